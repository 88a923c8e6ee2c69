"""Words of a batch of texts as flat arrays, for the steps that run inside tasks.

A word is a run of anything but the ASCII blanks: space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays per word take many times the size of the text, so a task handles this much text at a time.
SLICE_BYTES = 2 << 20

_SPACE = ord(" ")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end.

    ``spaced`` holds each word with one space after it, and ``bounds[i]:bounds[i + 1]`` are the words
    of text ``i``.
    """

    spaced: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts; a null has no words."""
        data, offsets = newline_terminated_buffers(texts)
        in_word = ~is_whitespace(data)
        after_word = np.r_[False, in_word][:-1]
        edges = np.flatnonzero(in_word != after_word)
        starts, ends = edges[0::2], edges[1::2]
        kept = data[in_word | after_word]
        word_offsets = offsets_of(ends - starts + 1)
        kept[word_offsets[1:] - 1] = _SPACE
        return cls(binary_array(kept, word_offsets), np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Return each word's index among the distinct words, and those."""
        encoded = self.spaced.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, which is the same in every task."""
        return hash_values(self.spaced)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the runs of words with the given starts and lengths, each word followed by one space."""
        data, offsets = buffers(self.spaced.take(concat_ranges(starts, lengths)))
        return binary_array(data, offsets[offsets_of(lengths)])

    def runs(self, length: int) -> np.ndarray:
        """Return the index of the first word of every run of ``length`` words within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Tell which bytes separate words."""
    return (data == _SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def newline_terminated_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of texts, with a line feed added to each so that no word spans two."""
    nothing, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    return buffers(
        pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(nothing), nothing, line_feed
        )
    )


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of strings or binary values, end to end, and the offsets that divide them."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Undo ``buffers``."""
    parts = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Divide values into lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one onto values that look random (the SplitMix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each of some binary values, none of them empty, reading eight bytes at a time."""
    data, offsets = buffers(values)
    lengths = np.diff(offsets)
    if len(lengths) == 0:
        return np.empty(0, np.uint64)
    at_every_byte = np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    )
    chunks = (lengths + 7) >> 3
    bounds = offsets_of(chunks)
    ends = np.repeat(offsets[1:], chunks)
    remaining = np.repeat(lengths, chunks) - 8 * concat_ranges(
        np.zeros_like(chunks), chunks
    )
    parts = at_every_byte[ends - remaining]
    parts[bounds[1:] - 1] <<= (8 * (8 * chunks - lengths)).astype(np.uint64)
    return np.add.reduceat(
        splitmix64(parts + remaining.view(np.uint64) * _GOLDEN), bounds[:-1]
    )


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive values; entry ``i`` is for the run that starts at ``i``."""
    count = max(len(values) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    values = values.astype(np.uint64, copy=False)
    for step in range(length):
        hashes += values[step : step + count]
        hashes *= _GOLDEN
    return splitmix64(hashes)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return where items of the given lengths start when laid end to end, and where the last one ends."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all pairs."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that divide equally long arrays into runs over which none of them changes."""
    size = len(keys[0])
    if size == 0:
        return np.zeros(1, np.int64)
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.r_[0, np.flatnonzero(changes) + 1, size]


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Divide texts into stretches of about ``size`` bytes. A text is never cut."""
    before = offsets_of(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(run_bounds(before // size).tolist()):
        yield slice(start, end)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Divide batches by the size of their column ``text``."""
    for batch in batches:
        for stretch in slice_by_bytes(batch["text"], size):
            yield batch[stretch]


def compress(*arrays: np.ndarray) -> bytes:
    """Pack equally long integer arrays for a shuffle, whose own compression is too weak for them.

    Bytes of the same significance are stored together, so the unused high ones take no room.
    """
    planes = (
        np.array(arrays, "<i8")
        .view(np.uint8)
        .reshape(len(arrays), -1, 8)
        .transpose(0, 2, 1)
    )
    return compress_bytes(np.ascontiguousarray(planes).ravel())


def decompress(packed: bytes, arrays: int) -> np.ndarray:
    """Undo ``compress``; the result has one row per array."""
    planes = decompress_bytes(packed).reshape(arrays, 8, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view("<i8").reshape(arrays, -1)


def compress_bytes(data: np.ndarray) -> bytes:
    """Compress bytes with Zstandard."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def decompress_bytes(packed: bytes) -> np.ndarray:
    """Undo ``compress_bytes``."""
    return np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"),
        np.uint8,
    )
