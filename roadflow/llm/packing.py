"""Pack document chunks into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then swapped for
two unpacked chunks if they use more of the freed capacity (Friesen and Langston, 'Analysis of a compound
bin packing algorithm', 1991). Chunks are partitioned into bounded-size shards, either by hash or by ranges of
the training order, and each shard is packed by one task. A shard holds thousands of sequences, and the
overhead of sharding is less than one sequence per shard.
"""

import math
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from roadflow.llm.corpus import row_struct
from roadflow.session import stash

PIECES_PER_SHARD = 20_000
TOKENS_PER_SHARD = 8_000_000


def pack(
    chunks_df: DataFrame,
    capacity: int,
    pieces_per_shard: int = PIECES_PER_SHARD,
    order: str | None = None,
) -> DataFrame:
    """Bin-pack rows into sequences of ``capacity`` tokens, assigning each a ``sequence_id`` and ``offset``.

    Every row must have a ``length`` between 1 and ``capacity``. Rows are never dropped, so any other length
    raises ``ValueError``. Chunks are contiguous within a sequence. Existing ``sequence_id`` and ``offset``
    columns are replaced; all others, such as those from ``tokenize_documents``, are passed through. Duplicate
    rows are packed as separate chunks. Among chunks of equal length, the last one is placed first.

    ``order`` names a column that numbers the documents from 0, without large gaps. If set, each sequence only
    holds chunks from one range of that order, and sequence IDs increase with the position of their longest chunk.
    """
    input_df = chunks_df.drop("sequence_id", "offset")
    # Materialize the sort keys before use so that a retried task sees the same values.
    sort_key = col(order).cast("long") if order else monotonically_increasing_id()
    df = stash(
        input_df.select(
            sort_key.alias("number"), col("length").cast("long"), row_struct()
        )
    )
    fits = coalesce(col("length").between(1, capacity), lit(False))
    count, n_tokens, n_invalid, max_key = df.agg(
        F.count("*"), F.sum("length"), count_if(~fits), F.max("number")
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    n_shards = max(
        1,
        math.ceil(count / pieces_per_shard),
        math.ceil((n_tokens or 0) / TOKENS_PER_SHARD),
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sort_indices = np.argsort(shard["number"].to_numpy(), kind="stable")
        lengths = shard["length"].to_numpy()[sort_indices]
        sequences = sorted(best_two_fit(lengths.tolist(), capacity))
        packed_indices = np.concatenate(sequences)
        sizes = [len(sequence) for sequence in sequences]
        shard_offsets = np.cumsum(lengths[packed_indices]) - lengths[packed_indices]
        return pa.table(
            {
                "row": shard["row"].take(sort_indices[packed_indices]),
                "sequence_id": (key[0].as_py() << 32)
                + np.repeat(np.arange(len(sizes)), sizes),
                "offset": shard_offsets
                - np.repeat(shard_offsets[np.cumsum(sizes) - sizes], sizes),
            }
        )

    shard_key = (
        expr(f"number div {(max_key or 0) // n_shards + 1}")
        if order
        else xxhash64("number")
    )
    sharded_df = df.withColumn(
        "shard", pmod(zeroifnull(shard_key), lit(n_shards)).cast("int")
    )
    packed_df = (
        sharded_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            df.select("row").schema.add("sequence_id", "long").add("offset", "long"),
        )
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_documents`` output into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield the chunk indices of each packed sequence."""
    unpacked = _RemainingPieces(lengths)
    while unpacked.lengths:
        sequence, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            sequence.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[sequence[-1]]
        # Swapping out a sequence's only chunk would just defer the longest chunks, which are the hardest to place.
        if (
            free_space
            and len(sequence) > 1
            and sum(pair := unpacked.tightest_pair(free_space + shortest)) > shortest
        ):
            evicted = sequence.pop()
            sequence += [unpacked.take(length) for length in pair]
            unpacked.add(evicted, shortest)
        yield sequence


class _RemainingPieces:
    """Unpacked chunks, indexed by length."""

    def __init__(self, lengths: list[int]):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[int]] = {}
        for piece, length in enumerate(lengths):
            self.add(piece, length)

    def add(self, piece: int, length: int) -> None:
        if length not in self._pieces:
            insort(self.lengths, length)
        self._pieces.setdefault(length, []).append(piece)

    def take(self, length: int) -> int:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return piece

    def longest_within(self, capacity: int) -> int:
        """Return the largest remaining length that fits in ``capacity``, or 0 if none fits."""
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else 0

    def tightest_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits, or ``()``. Ties go to the more balanced pair."""
        best_pair: tuple[int, ...] = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, capacity // 2)]
        ):
            longer = self.longest_within(capacity - shorter)
            if (
                longer > shorter or len(self._pieces[shorter]) > 1
            ) and longer + shorter > sum(best_pair):
                best_pair = (longer, shorter)
                if longer + shorter == capacity:
                    break
        return best_pair
