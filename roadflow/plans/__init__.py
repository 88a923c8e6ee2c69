"""Named queries over a dataset folder (see ``dataset``).

Each query takes a SparkSession and the folder path, and returns a DataFrame. A query that wraps a
job runs it with a new output folder under ``spark.checkpoint.dir`` and returns the output.
Streaming queries process their available backlog.

Where a query can be expressed in SQL, the sibling module ``NAME_sql`` defines the DuckDB reference
statement under the query's name in uppercase. The tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "congestion",
    "maps",
    "stations",
    "quality",
    "traffic",
    "network",
    "live",
    "estimates",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {}
    for area in AREAS:
        module = importlib.import_module(f"{__name__}.{area}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries
