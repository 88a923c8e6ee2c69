"""Document tokenization and chunking to the training sequence length."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roadflow.llm import words as w
from roadflow.llm.corpus import texts

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's 12 o'clock,\tSIR:  ́été\n\nΟΔΟΣ 字 's ..."


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int,
    word_by_word: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split the result into chunks of at most ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32), followed by the ``carried`` passthrough columns. Empty text yields one chunk with only
    ``eos_token_id``. Rows with duplicate ids are tokenized independently. No other special tokens are added.

    ``tokenizer_path`` is a ``tokenizers`` file that only needs to be readable on the driver. If the
    tokenizer ignores whitespace, ``word_by_word`` produces the same ids several times faster, since each worker
    encodes each distinct word only once.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if word_by_word and not _ignores_whitespace(_load_tokenizer(tokenizer_json)):
        raise ValueError(
            "this tokenizer encodes white space, so it cannot be applied word by word"
        )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encode" not in (state := broadcast_state.value):
            tokenizer = _load_tokenizer(state["definition"])
            state["encode"] = (
                _CachedWordEncoder(tokenizer).encode
                if word_by_word
                else partial(_encode_full_texts, tokenizer)
            )
        encode = state["encode"]
        for batch in w.split_text_batches(batches):
            ids, bounds = encode(batch["text"])
            ids = np.insert(ids.astype(ID_TYPE), bounds[1:], eos_token_id)
            bounds = bounds + np.arange(len(bounds))
            n_chunks = -(-np.diff(bounds) // max_length)
            chunk_idx = w.concat_ranges(np.zeros_like(n_chunks), n_chunks)
            offsets = np.r_[
                np.repeat(bounds[:-1], n_chunks) + chunk_idx * max_length, len(ids)
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_chunks),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_length,
                    "length": np.diff(offsets),
                    "ids": w.binary_array(ids, offsets * ID_TYPE.itemsize).cast(
                        pa.binary()
                    ),
                    **{
                        name: batch[name].take(
                            np.repeat(np.arange(len(batch)), n_chunks)
                        )
                        for name in carried
                    },
                }
            )

    passthrough_ddl = "".join(
        f", {name} {dtype}" for name, dtype in documents.select(*carried).dtypes
    )
    schema = f"doc_id bigint, piece int, start bigint, length bigint, ids binary{passthrough_ddl}"
    return texts(documents, *carried).mapInArrow(tokenize_batches, schema)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    probe = pa.array([_PROBE_TEXT])
    return np.array_equal(
        _CachedWordEncoder(tokenizer).encode(probe)[0],
        _encode_full_texts(tokenizer, probe)[0],
    )


def _encode_full_texts(
    tokenizer: Tokenizer, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
        for text in values.to_pylist()
    ]
    return np.concatenate(ids), w.offsets_of(
        np.array([len(text_ids) for text_ids in ids])
    )


class _CachedWordEncoder:
    """Encodes texts word by word, using a bounded cache of each word's token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = w.Words.of(values)
        codes, distinct_words = words.encoded()
        # Arrow rebuilds a hash table from the second argument on every call, so pass the smaller side there.
        match_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        cache_misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        ids_by_word = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        if len(ids_by_word) <= _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, cache_misses]),
                ids_by_word,
            )
        ids = ids_by_word.take(cache_idx[codes])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode space-terminated words in concatenated batches, mapping tokens back to words by character offset."""
        char_counts = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        ids = [np.empty(0, ID_TYPE)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = slice(start, start + _WORDS_PER_CALL)
            encoding = self._tokenizer.encode(
                w.buffers(words[batch])[0].tobytes().decode(), add_special_tokens=False
            )
            word_ends = np.cumsum(char_counts[batch]) - 1
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(
                    np.searchsorted(word_ends[:-1], token_starts, "right"),
                    minlength=len(word_ends),
                )
            )
        return w.list_array(np.concatenate(ids), w.offsets_of(np.concatenate(lengths)))
