import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import CONFLICTING_COLUMNS, DOCUMENT


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a multi-partition DataFrame of documents, with extra columns to expose name collisions."""

    def build_corpus(rows, schema=DOCUMENT):
        padded_rows = [
            (*row, *[None] * (schema.count(",") + 1 - len(row))) for row in rows
        ]
        documents_df = spark.createDataFrame(
            spark.sparkContext.parallelize(padded_rows, 3), schema
        )
        return documents_df.withColumns(
            {name: lit(name) for name in CONFLICTING_COLUMNS}
        )

    return build_corpus
