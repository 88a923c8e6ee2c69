"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet, so an
executor failure recomputes at most one stage. All stages except the last preserve the input schema.
Null texts are treated as empty, the first stage drops rows with a null id, and empty input yields empty output.
``run`` logs the input and output row counts of each stage.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import recipe
from roadflow.llm.corpus import drop_null_ids, with_row_index
from roadflow.llm.exact_dedup import drop_exact_duplicates
from roadflow.llm.language_id import fit_language_model, filter_by_language_score
from roadflow.llm.packing import pack
from roadflow.llm.queries import table
from roadflow.llm.simhash import drop_near_duplicates
from roadflow.session import stash, materialize_result

log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents with no letters or no recognized language.

    Unlabeled documents can still pass the filter. Raises ``ValueError`` if no document has a ``lang``,
    because the model would know no languages and reject the whole corpus.
    """
    model = fit_language_model(docs)
    if not model.languages and not drop_null_ids(docs).isEmpty():
        raise ValueError("no document has a lang to learn from")
    return filter_by_language_score(docs, model, recipe.MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. A document sampled twice yields two rows.

    Texts are never truncated, so each source ends at the document boundary closest to its target. Rows
    are returned in training order, and every contiguous range approximates the target weights.
    """
    return recipe.plan_source_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of every row in chunks, each with its assigned sequence and offset.

    Sequence ids follow the write order of the rows, which is recorded in the ``place`` column.
    """
    try:
        indexed_df = with_row_index(docs, "place")
    except AnalysisException:
        # Input that is not read directly from files must be materialized to get a row order.
        indexed_df = with_row_index(stash(docs), "place")
    return pack(
        recipe.pieces(indexed_df, carried=["place"]),
        recipe.SEQUENCE_LENGTH,
        order="place",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a dataset folder.

    Once a stage is materialized, its intermediate tables and the previous stage's output are deleted, so
    copies of the corpus do not accumulate in the shared folder.
    """

    def run_stages(stages: Sequence[tuple[str, Callable[..., DataFrame]]]) -> DataFrame:
        if not stages:
            return table(spark, sf_dir, "documents")
        *upstream_stages, (stage_name, stage_fn) = stages

        def apply_stage() -> DataFrame:
            docs = run_stages(upstream_stages)
            log.info("%s is given %d rows", stage_name, docs.count())
            return stage_fn(spark, docs, sf_dir)

        result_df = materialize_result(spark, apply_stage)
        log.info("%s passes on %d rows", stage_name, result_df.count())
        return result_df

    return run_stages(STAGES)
