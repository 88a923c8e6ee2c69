"""Mixing sources to target weights using a low-discrepancy schedule of fixed-size word blocks.

Each source's documents are shuffled, repeated as needed to reach its target, and split into fixed-size
blocks. Slot ``i`` of the training order is assigned the ``i``-th van der Corput point, which the cumulative
weights map to a source. A source's ``n``-th slot is then filled with its ``n``-th block. As a result, the
target weights hold approximately over any contiguous range of the training order, as well as overall.

A null source is treated as a regular source. Rows are deduplicated by id, keeping the longest text.
Only built-in functions are used. No single task has to process all sources or all of a source's documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    lpad,
    nanvl,
    pmod,
    regexp_count,
    reverse,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roadflow.llm.corpus import (
    WHITESPACE_CHARS,
    broadcast_if_small,
    deduplicate_by_id,
    compute_num_groups,
    drop_null_ids,
    precedence,
    text,
    row_struct,
    with_prefix_sums,
)
from roadflow.session import stash

_ROWS_PER_CHUNK = 500_000
_MAX_BROADCAST_SOURCES = 100_000
_SOURCE_CHUNKS = 256


@dataclass(frozen=True)
class MixPlan:
    """The plan for a training data mix.

    - ``sizes``: ``doc_id``, ``source`` and ``size`` in words, for every document.
    - ``targets``: ``source``, ``weight``, ``source_size`` and ``target`` in words, for every source.
    - ``pieces``: the training order. Each row places ``n_words`` words of ``doc_id``, starting at ``first_word``,
      at ``offset`` within the block in ``slot``, for one ``epoch`` of its ``source``. Slot numbers may have gaps.
    - ``max_repeats``: the maximum number of epochs per source.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame
    max_repeats: float

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, source ``target`` and number of words ``taken``.

        ``first_slot`` is the document's first slot in the training order, or null if it is not used.
        """
        usage_df = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        documents = self.sizes.join(usage_df, "doc_id", "left").fillna({"taken": 0})
        targets_df = self.targets.withColumnRenamed("source", "of")
        return documents.join(targets_df, col("source").eqNullSafe(col("of"))).select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return whole documents with all their columns, one row per occurrence in the mix.

        Rows are in training order, which is preserved when written as Parquet; see ``corpus.with_row_index``.
        The document that crosses a source's target is included if that gets at least as close to the target as
        dropping it and keeps the source within ``max_repeats``. A source therefore deviates from its planned word
        count by at most half that document, or by less than the whole document when the cap applies.
        """
        start_position = F.min(struct("slot", "offset")).alias("begins")
        usage_df = self.pieces.groupBy("doc_id", "epoch").agg(
            F.sum("n_words").alias("taken"), start_position
        )
        targets_df = self.targets.withColumnRenamed("source", "of")
        usage_df = usage_df.join(self.sizes, "doc_id").join(
            targets_df, col("source").eqNullSafe(col("of"))
        )
        overshoot = col("size") - col("taken")
        within_cap = (
            F.round("target") + overshoot <= col("source_size") * self.max_repeats
        )
        selected_df = usage_df.filter(
            (overshoot == 0) | ((overshoot <= col("taken")) & within_cap)
        ).select("doc_id", "begins.*")
        return (
            _deduplicate_documents(documents, row_struct())
            .join(selected_df, "doc_id")
            .orderBy("slot", "offset")
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``documents``, which need a ``source`` column.

    ``weights`` has one ``weight`` per ``source``; unlisted sources are excluded. Each source is capped at
    ``max_repeats`` epochs, and any leftover budget is redistributed by weight among the other sources. Each
    source meets its target to the nearest word. The mix is deterministic for the same documents and seed.
    """
    if budget < 0 or max_repeats <= 0 or block_words < 1:
        raise ValueError(
            "the budget may not be negative, and repeats and block size must be positive"
        )
    word_count = regexp_count(text(), lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")
    sizes_df = stash(
        _deduplicate_documents(documents, word_count.alias("size")).select(
            "doc_id", "source", "size"
        )
    )
    targets_df = stash(
        _with_quotas(
            _allocate_budget(sizes_df, weights, budget, max_repeats),
            max_repeats,
            block_words,
        )
    )
    n_sources, n_blocks, n_docs = targets_df.agg(
        count("*"), F.sum("blocks"), F.sum("documents")
    ).first()
    quotas_df = broadcast_if_small(
        targets_df.withColumnRenamed("source", "of"), n_sources, _MAX_BROADCAST_SOURCES
    )
    eligible_df = sizes_df.filter("size > 0").join(
        quotas_df.filter("quota > 0"), col("source").eqNullSafe(col("of"))
    )
    blocks_df = _split_into_blocks(
        eligible_df,
        block_words,
        seed,
        compute_num_groups(sizes_df, n_docs or 0, _ROWS_PER_CHUNK),
    )
    pieces_df = blocks_df.join(
        _schedule_blocks(targets_df, n_sources, n_blocks or 0), ["source_id", "block"]
    )
    return MixPlan(
        sizes_df,
        targets_df.select("source", "weight", "source_size", "target"),
        pieces_df.select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
        float(max_repeats),
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last."""
    sources_df = (
        drop_null_ids(documents).select(col("source").cast("string")).distinct()
    )
    # Range partition boundaries are sampled, so materialize the partition ids before using them.
    partitioned_df = sources_df.repartitionByRange(asc_nulls_last("source")).withColumn(
        "stretch", spark_partition_id()
    )
    ranked_df = with_prefix_sums(
        stash(partitioned_df), [], [asc_nulls_last("source")], rank=lit(1)
    )
    weight = get(
        lit([float(weight) for weight in pattern]),
        (col("rank") % len(pattern)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


def _deduplicate_documents(documents: DataFrame, value_col: Column) -> DataFrame:
    df = drop_null_ids(documents).select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        precedence().alias("precedence"),
        value_col,
    )
    return deduplicate_by_id(df, "precedence", "source")


def _allocate_budget(
    sizes_df: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget in proportion to the weights, subject to each source's cap (water-filling).

    Sources saturate in order of their cap-to-weight ratio. For each source, assuming that all earlier ones
    are saturated gives a candidate number of words per unit weight. The largest candidate is the solution.
    """
    weights_df = weights.groupBy(col("source").cast("string").alias("of")).agg(
        F.max("weight").alias("given")
    )
    sources_df = stash(
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(weights_df, col("source").eqNullSafe(col("of")), "left")
        .withColumn(
            "weight", greatest(nanvl(col("given").cast("double"), lit(0.0)), lit(0.0))
        )
        .withColumn(
            "cap",
            when(col("weight") > 0, col("source_size") * float(max_repeats)).otherwise(
                0.0
            ),
        )
    )
    total_words, total_cap = sources_df.agg(
        *(zeroifnull(F.sum(name)) for name in ("source_size", "cap"))
    ).first()
    by_cap_ratio = sources_df.filter("weight > 0").groupBy(
        (col("cap") / col("weight")).alias("room")
    )
    tiers_df = by_cap_ratio.agg(
        F.sum("cap").alias("cap"), F.sum("weight").alias("weight")
    )
    tiers_df = tiers_df.withColumn("stretch", -floor(log1p("room") * _SOURCE_CHUNKS))
    cumulative_df = with_prefix_sums(
        tiers_df, [], [desc("room")], later_caps=col("cap"), later_weight=col("weight")
    )
    saturated_words = total_cap - col("later_caps") - col("cap")
    (words_per_weight,) = cumulative_df.agg(
        F.max(
            (total_words * float(budget) - saturated_words)
            / (col("weight") + col("later_weight"))
        )
    ).first()
    target = least("cap", col("weight") * (words_per_weight or 0.0))
    return sources_df.select(
        "source", "weight", "source_size", "documents", target.alias("target")
    )


def _with_quotas(
    targets_df: DataFrame, max_repeats: float, block_words: int
) -> DataFrame:
    """Add each source's integer word quota, its block count and the start of its range of schedule points."""
    quota = least(
        F.round("target").cast("long"), floor(col("source_size") * float(max_repeats))
    )
    quotas_df = targets_df.withColumn("quota", quota).withColumns(
        {
            "blocks": expr(f"(quota + {block_words - 1}) div {block_words}"),
            "stretch": pmod(xxhash64("source"), lit(_SOURCE_CHUNKS)),
        }
    )
    return with_prefix_sums(
        quotas_df, [], ["source"], source_id=lit(1), first_point=col("blocks")
    ).drop("stretch")


def _schedule_blocks(targets_df: DataFrame, n_sources: int, n_blocks: int) -> DataFrame:
    """Return each ``slot`` with its ``source_id`` and ``block``, its rank among that source's slots.

    Bit-reversing the slot numbers yields each point exactly once, so a source gets exactly one slot
    per block. Points are matched to source ranges with a binned range join on ``cell``.
    """
    n_bits = max(n_blocks - 1, 1).bit_length()
    bin_size = max(1, n_blocks // max(4 * n_sources, 1024))
    chunk_size = -(
        -(1 << n_bits) // compute_num_groups(targets_df, n_blocks, _ROWS_PER_CHUNK)
    )
    point = conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("long")
    slots_df = (
        targets_df.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", point)
    )
    bins = expr(
        f"sequence(first_point div {bin_size}, (first_point + blocks - 1) div {bin_size})"
    )
    ranges_df = targets_df.filter("blocks > 0").select(
        "source_id", "first_point", "blocks", explode(bins).alias("cell")
    )
    assigned_df = (
        slots_df.withColumn("cell", expr(f"point div {bin_size}"))
        .join(broadcast_if_small(ranges_df, n_sources, _MAX_BROADCAST_SOURCES), "cell")
        .filter("point >= first_point AND point < first_point + blocks")
        .select("slot", "source_id", expr(f"slot div {chunk_size}").alias("stretch"))
    )
    return with_prefix_sums(assigned_df, ["source_id"], ["slot"], block=lit(1)).drop(
        "stretch"
    )


def _split_into_blocks(
    documents: DataFrame, block_words: int, seed: int, n_chunks: int
) -> DataFrame:
    """Concatenate each source's documents, in a new random order per epoch, and split them into blocks."""
    epoch = explode(expr("sequence(0, int((quota - 1) div source_size))"))
    shuffled_df = (
        documents.select(
            "doc_id",
            "source",
            "source_id",
            "size",
            "source_size",
            "quota",
            epoch.alias("epoch"),
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
        .withColumn("stretch", pmod("draw", lit(n_chunks)))
    )
    pieces_df = (
        with_prefix_sums(
            shuffled_df, ["source_id", "epoch"], ["draw", "doc_id"], before=col("size")
        )
        .withColumn("start", expr("epoch * source_size + before"))
        .withColumn("end", expr("least(start + size, quota)"))
        .filter("start < end")
        .withColumn(
            "block",
            explode(
                expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
            ),
        )
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return pieces_df.select(
        "source_id",
        "block",
        "source",
        "doc_id",
        "epoch",
        (piece_start - block_start).alias("offset"),
        (piece_start - col("start")).alias("first_word"),
        (least("end", block_start + block_words) - piece_start).alias("n_words"),
    )
