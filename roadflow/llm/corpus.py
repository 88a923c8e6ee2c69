"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from roadflow.session import shuffle_partitions, stash

WHITESPACE_CHARS = r"\x20\x09-\x0D"

_MAX_BROADCAST_FILES = 4_000_000


def text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.filter(col("doc_id").isNotNull())


def texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, plus any extra columns."""
    return drop_null_ids(documents).select(
        col("doc_id").cast("long").alias("doc_id"), text().alias("text"), *extra_cols
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def precedence() -> Column:
    """Return the sort key for rows that share an id: longest text first, with a hash as the tiebreaker."""
    return struct(
        (-octet_length(text())).alias("length"), xxhash64(text()).alias("hash")
    )


def deduplicate_by_id(df: DataFrame, *order: Column | str) -> DataFrame:
    """Keep one row per ``doc_id``. Spark drops most duplicates of a frequent id before the shuffle."""
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    return df.withColumn("id_rank", rank).filter("id_rank = 1").drop("id_rank")


def deduplicated_texts(documents: DataFrame) -> DataFrame:
    """Like ``texts``, with one row per id."""
    return deduplicate_by_id(texts(documents), precedence())


def filter_documents_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document whose ``doc_id`` is in ``ids``."""
    rows = drop_null_ids(documents).select(
        col("doc_id").cast("long"), precedence().alias("precedence"), row_struct()
    )
    return (
        deduplicate_by_id(rows, "precedence")
        .join(ids.select("doc_id"), "doc_id", "left_semi")
        .select("row.*")
    )


def corpus_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes."""
    return drop_null_ids(documents).agg(F.sum(octet_length(text()))).first()[0] or 0


def compute_num_groups(df: DataFrame, total_size: float, size_per_group: float) -> int:
    """Return the number of groups needed to stay within ``size_per_group``, at least one per shuffle partition."""
    return max(
        math.ceil(total_size / size_per_group), shuffle_partitions(df.sparkSession)
    )


def broadcast_if_small(df: DataFrame, size: int, threshold: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` is at most ``threshold``. Larger inputs are shuffled as usual."""
    return broadcast(df) if size <= threshold else df


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, key: str, weight_col: str, max_broadcast_keys: int
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key. ``weight_col`` must be high for every hot key.

    The top ``max_broadcast_keys`` keys by weight use a broadcast join. Only rows with the remaining keys,
    none of which can be frequent, are shuffled.
    """
    if lookup.count() <= max_broadcast_keys:
        return df.join(broadcast(lookup), key, "left")
    hot_keys = broadcast(
        lookup.orderBy(desc(weight_col), key).limit(max_broadcast_keys)
    )
    return df.join(hot_keys, key).union(
        df.join(hot_keys, key, "anti").join(lookup, key, "left")
    )


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index to a Parquet table, ordered by Spark's part file names and then by position in the file."""
    metadata = df.metadataColumn("_metadata")
    preceding_files = Window.orderBy(length("name"), "name", "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_counts = df.groupBy(
        metadata["file_name"].alias("name"),
        xxhash64(metadata["file_path"]).alias("file"),
    ).count()
    file_offsets = stash(
        row_counts.select(
            "file", zeroifnull(F.sum("count").over(preceding_files)).alias("first")
        )
    )
    file_rows = df.select(
        row_struct(),
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("index"),
    )
    joined = file_rows.join(
        broadcast_if_small(file_offsets, file_offsets.count(), _MAX_BROADCAST_FILES),
        "file",
    )
    return joined.select(
        col("row").withField(index_col, col("first") + col("index")).alias("row")
    ).select("row.*")


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum within each group for each of ``values``.

    ``df`` must have a ``stretch`` column that splits each group into ordered chunks of bounded size; ``order``
    applies within a chunk. Only a group's per-chunk totals are shuffled to a single task. Keys must not be null.
    """
    keys = [*group_cols, "stretch"]
    preceding_frame = (Window.unboundedPreceding, -1)
    chunk_totals = df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding_chunks = (
        Window.partitionBy(*group_cols).orderBy("stretch").rowsBetween(*preceding_frame)
    )
    chunk_offsets = chunk_totals.select(
        *keys, *(F.sum(name).over(preceding_chunks).alias(name) for name in values)
    )
    preceding_rows = (
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(*preceding_frame)
    )
    prefix_sums = {
        name: coalesce(name, lit(0))
        + coalesce(F.sum(value).over(preceding_rows), lit(0))
        for name, value in values.items()
    }
    return df.join(chunk_offsets, keys).withColumns(prefix_sums)
