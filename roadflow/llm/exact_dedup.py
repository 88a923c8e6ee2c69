"""Skew-resistant exact deduplication.

Texts are duplicates if they match after removing all ASCII whitespace, so null, empty and whitespace-only texts
are all equal. The canonical record of a group is the one with the most characters, with ties going to the smallest id.

A Misra-Gries pass finds candidate heavy-hitter digests, and an exact aggregation over just those selects their
canonical records. At most ``counters`` of these are broadcast, so their duplicates are resolved map-side.
All other digests are shuffled as usual: none of them accounts for more than ``1 / counters`` of the rows.

Rows that share an id are compared independently by their text. Exactly one of any identical rows is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    count,
    first,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from roadflow.llm.corpus import WHITESPACE_CHARS, drop_null_ids, text, row_struct
from roadflow.llm.heavy_hitters import find_frequent_keys
from roadflow.session import stash

DEFAULT_NUM_COUNTERS = 8192


def mark_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row."""
    digests = stash(_hash_documents(documents))
    annotated = _with_canonical_records(digests, digests, counters)
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known_duplicates = annotated.filter(_is_known_duplicate()).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        lit(False).alias("kept"),
        "text_sha256",
    )
    shuffled = annotated.filter(~_is_known_duplicate()).select(
        "doc_id",
        first("doc_id").over(group_window).alias("keep_id"),
        coalesce("copies", count("*").over(group_window)).alias("group_size"),
        (row_number().over(_dedup_window()) == 1).alias("kept"),
        "text_sha256",
    )
    return shuffled.unionByName(known_duplicates)


def drop_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the deduplicated rows with all their columns. Duplicates of a frequent text are dropped before the shuffle."""
    annotated = _with_canonical_records(
        _hash_documents(documents, row_struct()),
        stash(_hash_documents(documents)),
        counters,
    )
    ranked = annotated.filter(~_is_known_duplicate()).select(
        "row", row_number().over(_dedup_window()).alias("rank")
    )
    return ranked.filter("rank = 1").select("row.*")


def _hash_documents(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    return drop_null_ids(documents).select(
        col("doc_id").cast("long"),
        (-char_length(text())).alias("shortness"),
        sha2(regexp_replace(text(), f"[{WHITESPACE_CHARS}]+", ""), 256).alias(
            "text_sha256"
        ),
        *extra_cols,
    )


def _with_canonical_records(
    df: DataFrame, digests: DataFrame, counters: int
) -> DataFrame:
    """Add the canonical record (``winner``) and exact group size (``copies``) to rows with a frequent digest."""
    keyed = digests.withColumn("key", xxhash64("text_sha256"))
    canonical_records = (
        keyed.join(broadcast(find_frequent_keys(keyed, counters)), "key", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(_rank_key()).alias("winner"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return df.join(broadcast(stash(canonical_records)), "text_sha256", "left")


def _rank_key() -> Column:
    return struct("shortness", "doc_id")


def _is_known_duplicate() -> Column:
    return coalesce(col("winner") < _rank_key(), lit(False))


def _dedup_window():
    return Window.partitionBy("text_sha256").orderBy("shortness", "doc_id")
