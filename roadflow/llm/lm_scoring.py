"""Scoring documents by cross-entropy difference (Moore and Lewis, 'Intelligent selection of language model
training data', 2010).

Two bigram models are trained: a target model on the target documents and a background model on all documents.
They share the same vocabulary and smoothing, so the difference between their losses measures similarity to the
target rather than word frequency. Scoring is leave-one-out: a document's own counts are excluded, so being in
the target set gives it no advantage.

The counts are never collected on one node. Documents are hash-partitioned into groups of bounded size, and each
group also owns a shard of the n-grams. A group sends its local count of each n-gram to the owner and receives
the global count, so an n-gram is shuffled once per group regardless of its frequency. With many groups, counts
are routed over multiple hops, each of which resolves one digit of the owner's id and partially aggregates the
counts. This limits each group to a few hundred messages and keeps those messages large.

The vocabulary is not collected either. The most frequent words are broadcast and encoded as compact ids, and the
rest as 64-bit hashes. An out-of-vocabulary word occurs in only one document and is sent to that document's group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm import words as w
from roadflow.llm.corpus import compute_num_groups, precedence, texts
from roadflow.session import stash

MAX_BROADCAST_WORDS = 1 << 20
TOKENS_PER_GROUP = 750_000
SMOOTHING = 100.0
FAN_OUT = 512

# Id 0 is reserved for "no word": a unigram is stored as the bigram (0, word), and (0, 0) counts all tokens.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_SORT_COLUMNS = ("doc_id", "length", "hash")
_WORD_FLUSH_THRESHOLD = 2_000_000
_STRIP_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~ "

_WORD_COUNTS_SCHEMA = pa.schema(
    {"word": pa.int64(), "uses": pa.int64(), "doc_id": pa.int64()}
)
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "length": pa.int32(),
        "hash": pa.int64(),
        "ids": pa.binary(),
        "others": pa.binary(),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {"sender": pa.int32(), "receiver": pa.int32(), "counts": pa.binary()}
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "target_loss": pa.float64(),
        "background_loss": pa.float64(),
        "score": pa.float64(),
    }
)


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    smoothing: float = SMOOTHING,
    tokens_per_group: int = TOKENS_PER_GROUP,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score every document against the target set, the documents whose ``doc_id`` is in ``target_ids``.

    Returns ``doc_id``, ``n_tokens``, the mean per-token ``target_loss`` and ``background_loss`` in nats, and
    their difference as ``score``. Lower scores mean greater similarity to the target.

    Tokens are lowercased words with leading and trailing ASCII punctuation stripped (punctuation-only words are
    left unchanged), plus an end-of-document token, so an empty text has one token. The vocabulary contains every
    word that occurs at least twice in the corpus; singletons map to one unknown token. Bigram counts are smoothed
    towards the unigram model with a prior weight of ``smoothing`` observations, and unigram counts use add-one
    smoothing. With no target documents, the target model is uniform. Rows with duplicate ids all contribute to
    the vocabulary, but only the longest text is modelled and scored.

    At most ``max_broadcast_words`` words get a compact id, and a group sends to at most ``fan_out`` groups per hop.
    Neither setting affects the scores.
    """
    if fan_out < 2:
        raise ValueError("a group must be able to write to two others")
    counts_df = _count_words(texts(documents))
    in_vocab = col("word").isNotNull() & (col("uses") > 1)
    n_tokens, vocab_size = counts_df.agg(F.sum("uses"), count_if(in_vocab)).first()
    hop = _Hop.first(
        compute_num_groups(documents, n_tokens or 0, tokens_per_group), fan_out
    )
    n_groups = hop.groups
    frequent_words_bc = documents.sparkSession.sparkContext.broadcast(
        _most_frequent_words(counts_df.filter(in_vocab), max_broadcast_words)
    )
    n_symbols = vocab_size + _FIRST_WORD - 1
    group_col = pmod(xxhash64("doc_id"), lit(n_groups)).cast("int").alias("group")

    encoded_df = texts(documents, precedence().alias("precedence")).mapInArrow(
        lambda batches: _encode(batches, frequent_words_bc.value),
        from_arrow_schema(_ENCODED_SCHEMA),
    )
    target_ids_df = (
        target_ids.select(col("doc_id").cast("long"))
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    oov_df = counts_df.filter("word IS NOT NULL AND uses = 1").select(
        "doc_id", col("word").alias("unknown")
    )
    group_rows = (
        encoded_df.unionByName(target_ids_df, True)
        .unionByName(oov_df, True)
        .select("*", group_col)
    )
    group_rows = group_rows.repartitionById(n_groups, "group").groupBy("group")

    requests_df = group_rows.applyInArrow(
        lambda table: _emit_local_counts(table, hop), from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return group_rows.cogroup(_aggregate_global_counts(requests_df, hop)).applyInArrow(
        lambda table, responses: _score(table, responses, hop, n_symbols, smoothing),
        from_arrow_schema(_SCORE_SCHEMA),
    )


@dataclass(frozen=True)
class _Hop:
    """A routing step between ``groups`` whose base-``width`` ids differ only in the digit with place value ``place``."""

    groups: int
    width: int
    place: int = 1

    @classmethod
    def first(cls, min_groups: int, fan_out: int) -> "_Hop":
        n_hops = max(1, math.ceil(math.log(min_groups, fan_out)))
        width = min(math.ceil(min_groups ** (1 / n_hops)), fan_out)
        return cls(width**n_hops, width)

    def following(self) -> "_Hop | None":
        next_place = self.place * self.width
        return (
            _Hop(self.groups, self.width, next_place)
            if next_place < self.groups
            else None
        )

    def sorted(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort n-grams by this hop's digit of their owner's id, and the sorted digits."""
        contexts, words = ngrams.view(np.uint64)
        digits = (
            w.splitmix64(w.splitmix64(contexts) + words)
            // np.uint64(self.place)
            % np.uint64(self.width)
        )
        order = np.argsort(digits.astype(np.min_scalar_type(self.width)), kind="stable")
        return order, digits[order]

    def reports(
        self, sender: int, ngrams: np.ndarray, digits: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one request per digit from n-grams in ``sorted`` order and their target and background counts."""
        contexts, words = ngrams
        receiver_base = sender - sender // self.place % self.width * self.place
        requests = [
            {
                "sender": sender,
                "receiver": receiver_base + int(digits[start]) * self.place,
                "counts": w.compress(
                    np.diff(contexts[start:end], prepend=0),
                    words[start:end],
                    *counts[:, start:end],
                ),
            }
            for start, end in pairwise(w.run_bounds(digits).tolist())
        ]
        return pa.Table.from_pylist(requests, _MESSAGE_SCHEMA)


def _aggregate_global_counts(requests_df: DataFrame, hop: _Hop) -> GroupedData:
    """Sum the requests' partial counts and return responses with the global counts, grouped by original sender."""
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    next_hop = hop.following()
    by_receiver = requests_df.repartitionById(hop.groups, "receiver").groupBy(
        "receiver"
    )
    if next_hop:
        forwarded_df = by_receiver.applyInArrow(
            lambda table: _Inbox.of(table).passed_on(next_hop), schema
        )
        responses_df = by_receiver.cogroup(
            _aggregate_global_counts(forwarded_df, next_hop)
        ).applyInArrow(
            lambda table, responses: _Inbox.of(table).passed_back(responses, next_hop),
            schema,
        )
    else:
        responses_df = by_receiver.applyInArrow(
            lambda table: _Inbox.of(table).answered(), schema
        )
    return responses_df.repartitionById(hop.groups, "sender").groupBy("sender")


def _hash_tokens(text_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = w.Words.of(text_array)
    lowered = pc.utf8_lower(words.spaced.cast(pa.large_string()))
    stripped = pc.ascii_trim(lowered, _STRIP_CHARS)
    return (
        w.hash_values(pc.if_else(pc.equal(stripped, ""), lowered, stripped)).view(
            np.int64
        ),
        words.bounds,
    )


def _count_words(documents: DataFrame) -> DataFrame:
    """Return each ``word``'s count as ``uses``, with the ``doc_id`` for singletons. A null word is the end token."""

    def flush(buffer: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes, doc_ids = map(np.concatenate, zip(*buffer, strict=True))
        words, counts = np.unique(hashes, return_counts=True)
        is_repeated = counts > 1
        is_singleton = pc.is_in(hashes, pa.array(words[~is_repeated])).to_numpy(
            zero_copy_only=False
        )
        yield pa.record_batch(
            [
                words[is_repeated],
                counts[is_repeated],
                pa.nulls(is_repeated.sum(), pa.int64()),
            ],
            _WORD_COUNTS_SCHEMA,
        )
        yield pa.record_batch(
            [hashes[is_singleton], counts[~is_repeated], doc_ids[is_singleton]],
            _WORD_COUNTS_SCHEMA,
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_end_tokens = [], 0
        for batch in w.split_text_batches(batches):
            hashes, bounds = _hash_tokens(batch["text"])
            buffer.append(
                (hashes, np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds)))
            )
            n_end_tokens += len(batch)
            if sum(len(hashes) for hashes, _ in buffer) > _WORD_FLUSH_THRESHOLD:
                yield from flush(buffer)
                buffer = []
        if buffer:
            yield from flush(buffer)
        yield pa.RecordBatch.from_pylist([{"uses": n_end_tokens}], _WORD_COUNTS_SCHEMA)

    partial_counts_df = documents.mapInArrow(
        count_partition, from_arrow_schema(_WORD_COUNTS_SCHEMA)
    )
    return stash(
        partial_counts_df.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.max("doc_id").alias("doc_id")
        )
    )


def _most_frequent_words(counts_df: DataFrame, max_words: int) -> np.ndarray:
    """Return the sorted hashes of the most frequent words, up to ``max_words`` of them."""
    # Derive the frequency cutoff from a histogram of the counts to avoid sorting the whole vocabulary.
    running_total = F.sum("count").over(Window.orderBy(desc("uses")))
    top_bins_df = (
        counts_df.groupBy("uses")
        .count()
        .withColumn("as_common", running_total)
        .filter(col("as_common") <= max_words)
    )
    (min_count,) = top_bins_df.agg(F.min("uses")).first()
    return np.sort(
        counts_df.filter(col("uses") >= lit(min_count))
        .select("word")
        .toArrow()["word"]
        .to_numpy()
    )


def _encode(
    batches: Iterator[pa.RecordBatch], frequent_words: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode tokens as ids. Words without an id get an ``_UNKNOWN`` placeholder, with their hash in ``others``."""
    for batch in w.split_text_batches(batches):
        hashes, bounds = _hash_tokens(batch["text"])
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        positions = np.searchsorted(frequent_words, unique_hashes)
        has_id = positions < np.searchsorted(frequent_words, unique_hashes, "right")
        ids = np.insert(
            np.where(has_id, positions + _FIRST_WORD, _UNKNOWN)[codes],
            bounds[1:],
            _BOUNDARY,
        ).astype("<i4")
        rare_idx = np.flatnonzero(~has_id[codes])
        packed = [
            w.binary_array(ids, 4 * (bounds + np.arange(len(bounds)))).cast(
                pa.binary()
            ),
            w.binary_array(
                hashes[rare_idx].astype("<i8"), 8 * np.searchsorted(rare_idx, bounds)
            ).cast(pa.binary()),
        ]
        yield pa.record_batch(
            [batch["doc_id"], *batch["precedence"].flatten(), *packed], _ENCODED_SCHEMA
        )


@dataclass(frozen=True)
class _Group:
    """The tokens and n-grams of one group of documents.

    ``ngrams`` holds the distinct n-grams as a row of contexts and a row of words, sorted by their routing
    ``digits``. ``uses`` holds the index of the n-gram ending at each token, with one row each for the empty
    n-gram, unigrams and bigrams.
    """

    doc_ids: np.ndarray
    in_target: np.ndarray
    owners: np.ndarray
    ngrams: np.ndarray
    digits: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, group_rows: pa.Table, hop: _Hop) -> "_Group":
        """Build a group from its rows. Rows without ``ids`` either hold an ``unknown`` word or flag a target document."""
        docs = group_rows.filter(pc.is_valid(group_rows["ids"])).sort_by(
            [(key, "ascending") for key in _SORT_COLUMNS]
        )
        docs = docs.take(w.run_bounds(docs["doc_id"].to_numpy())[:-1])
        doc_ids = docs["doc_id"].to_numpy()
        target_ids = group_rows["doc_id"].filter(
            pc.and_(pc.is_null(group_rows["ids"]), pc.is_null(group_rows["unknown"]))
        )
        in_target = np.isin(doc_ids, target_ids.to_numpy())
        data, offsets = w.buffers(docs["ids"].combine_chunks())
        ids = data.view("<i4").astype(np.int64)
        rare_hashes = w.buffers(docs["others"].combine_chunks())[0].view("<i8")
        ids[ids == _UNKNOWN] = np.where(
            np.isin(rare_hashes, group_rows["unknown"].drop_null().to_numpy()),
            _UNKNOWN,
            rare_hashes,
        )
        words, codes = np.unique(ids, return_inverse=True)
        # Every document ends with a boundary token, which is also the context of the next document's first word.
        bigrams, bigram_codes = np.unique(
            np.roll(codes, 1) * len(words) + codes, return_inverse=True
        )
        zeros = np.zeros_like(ids)
        unigrams = np.r_[zeros[:1], words]
        ngrams = np.hstack(
            [
                [np.zeros_like(unigrams), unigrams],
                words[np.array(np.divmod(bigrams, len(words)))],
            ]
        )
        ngram_idx = np.r_[zeros, 1 + codes, len(unigrams) + bigram_codes]
        order, digits = hop.sorted(ngrams)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        doc_idx = np.repeat(np.arange(len(docs)), np.diff(offsets) // 4)
        return cls(
            doc_ids,
            in_target,
            doc_idx,
            ngrams[:, order],
            digits,
            inverse_order[ngram_idx].reshape(3, -1),
        )


def _emit_local_counts(group_rows: pa.Table, hop: _Hop) -> pa.Table:
    """Return requests containing this group's local target and background n-gram counts."""
    group = _Group.of(group_rows, hop)
    background_counts = np.bincount(group.uses.ravel())
    target_counts = np.bincount(
        group.uses[:, group.in_target[group.owners]].ravel(),
        minlength=len(background_counts),
    )
    return hop.reports(
        group_rows["group"][0].as_py(),
        group.ngrams,
        group.digits,
        np.array([target_counts, background_counts]),
    )


@dataclass(frozen=True)
class _Inbox:
    """The requests received by one group (``reports``), with their distinct ``ngrams`` and summed ``counts``.

    ``listed`` holds each request's indices into ``ngrams``.
    """

    reports: pa.Table
    ngrams: np.ndarray
    counts: np.ndarray
    listed: list[np.ndarray]

    @classmethod
    def of(cls, requests: pa.Table) -> "_Inbox":
        payloads = [w.decompress(blob, 4) for blob in requests["counts"].to_pylist()]
        contexts = pc.dictionary_encode(
            np.concatenate([np.cumsum(payload[0]) for payload in payloads])
        )
        words = pc.dictionary_encode(
            np.concatenate([payload[1] for payload in payloads])
        )
        keys = (
            contexts.indices.to_numpy().astype(np.int64) * len(words.dictionary)
            + words.indices.to_numpy()
        )
        unique_keys, ngram_idx = np.unique(keys, return_inverse=True)
        context_idx, word_idx = np.divmod(unique_keys, len(words.dictionary))
        return cls(
            requests,
            np.array(
                [
                    contexts.dictionary.to_numpy()[context_idx],
                    words.dictionary.to_numpy()[word_idx],
                ]
            ),
            np.array(
                [
                    np.bincount(
                        ngram_idx,
                        np.concatenate([payload[row] for payload in payloads]),
                    )
                    for row in (2, 3)
                ]
            ),
            np.split(
                ngram_idx, np.cumsum([payload.shape[1] for payload in payloads])[:-1]
            ),
        )

    def answered(self, global_counts: np.ndarray | None = None) -> pa.Table:
        """Build a response per request, in its n-gram order. Defaults to the local sums, which are global at the owner."""
        global_counts = self.counts if global_counts is None else global_counts
        payloads = pa.array(
            [
                w.compress(*global_counts.take(ngram_idx, axis=1))
                for ngram_idx in self.listed
            ],
            pa.binary(),
        )
        return pa.table(
            [self.reports["sender"], self.reports["receiver"], payloads],
            _MESSAGE_SCHEMA,
        )

    def passed_on(self, hop: _Hop) -> pa.Table:
        order, digits = self._sorted(hop)
        return hop.reports(
            self.reports["receiver"][0].as_py(),
            self.ngrams[:, order],
            digits,
            self.counts[:, order],
        )

    def passed_back(self, responses: pa.Table, hop: _Hop) -> pa.Table:
        global_counts = np.empty(self.counts.shape, np.int64)
        global_counts[:, self._sorted(hop)[0]] = _concat_global_counts(responses)
        return self.answered(global_counts)

    def _sorted(self, hop: _Hop) -> tuple[np.ndarray, np.ndarray]:
        # The forward and return passes must use the same order, regardless of the order in which requests are read.
        value_order = np.lexsort(self.ngrams[::-1])
        order, digits = hop.sorted(self.ngrams.take(value_order, axis=1))
        return value_order[order], digits


def _concat_global_counts(responses: pa.Table) -> np.ndarray:
    """Concatenate the responses to one sender by receiver, which restores the order in which it sent the n-grams."""
    return np.hstack(
        [
            w.decompress(blob, 2)
            for blob in responses.sort_by("receiver")["counts"].to_pylist()
        ]
    )


def _score(
    group_rows: pa.Table,
    responses: pa.Table,
    hop: _Hop,
    n_symbols: int,
    smoothing: float,
) -> pa.Table:
    if not len(responses):
        return _SCORE_SCHEMA.empty_table()
    group = _Group.of(group_rows, hop)
    global_counts = _concat_global_counts(responses)
    n_tokens = np.bincount(group.owners)
    in_doc_counts = [n_tokens[group.owners]]
    for idx in group.uses[1:]:
        _, inverse, counts = np.unique(
            idx * len(n_tokens) + group.owners, return_inverse=True, return_counts=True
        )
        in_doc_counts.append(counts[inverse])

    losses = []
    for model_counts, in_model in zip(
        global_counts, (group.in_target[group.owners], True), strict=True
    ):
        total_count, unigram_count, bigram_count = (
            model_counts[idx] - in_model * held_out
            for idx, held_out in zip(group.uses, in_doc_counts, strict=True)
        )
        # The first word's context is the boundary token, so use the count at the same document's last token.
        context_count = np.roll(unigram_count, 1)
        context_count[w.offsets_of(n_tokens)[:-1]] = unigram_count[
            w.offsets_of(n_tokens)[1:] - 1
        ]
        probs = (
            bigram_count + smoothing * (unigram_count + 1) / (total_count + n_symbols)
        ) / (context_count + smoothing)
        losses.append(np.bincount(group.owners, -np.log(probs)) / n_tokens)
    return pa.table(
        [group.doc_ids, n_tokens, *losses, losses[0] - losses[1]], _SCORE_SCHEMA
    )
