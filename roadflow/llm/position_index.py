"""A bit-sliced index for finding strings at edit distance 1 from a query, 64 strings per operation.

The index holds one bitset over the strings for each (position, character) pair. A query is scanned left to
right while tracking two bitsets: strings that match exactly so far, and strings that match with one edit
(adapted from Wu and Manber, 'Fast text searching allowing errors', 1992, with bits representing strings instead
of pattern positions). An insertion or deletion shifts later positions by one, so one-edit matches are checked
against the adjacent position's bitsets.
"""

from dataclasses import dataclass

import numpy as np

from roadflow.llm.words import offsets_of, concat_ranges

END = -1
NO_POSITION = np.iinfo(np.int64).max

_ONE = np.uint64(1)
_LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)


@dataclass(frozen=True)
class PositionIndex:
    """Bitmap index where bit ``i`` of ``bitsets[position, letter]`` is set if ``letters[i, position] == letter``."""

    letters: np.ndarray
    bitsets: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> "PositionIndex":
        """Build an index from rows of code points. Every row, including the longest, must be padded with ``END``."""
        alphabet, letters = np.unique(strings, return_inverse=True)
        n_strings, width = strings.shape
        letters = letters.reshape(n_strings, width)
        bitsets = np.zeros((width, len(alphabet), (n_strings + 63) // 64), np.uint64)
        string_ids = np.arange(n_strings)[:, None]
        bit_masks = np.broadcast_to(
            _ONE << (string_ids % 64).astype(np.uint64), letters.shape
        )
        flat_indices = np.ravel_multi_index(
            (np.arange(width), letters, string_ids // 64), bitsets.shape
        )
        np.add.at(bitsets.reshape(-1), flat_indices.ravel(), bit_masks.ravel())
        return cls(letters, bitsets)

    def one_edit_away(
        self,
        query_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        length_diff: int,
        edit_before: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's number of matches at edit distance 1 and its first match index, or ``NO_POSITION``.

        ``query_ids`` are row numbers in the index. Each query is compared with the strings in ``[start, end)``.
        That range must be non-empty, and all its strings must be ``length_diff`` (-1, 0 or 1) characters longer
        than the query. A string only matches if its first mismatch position is below the query's ``edit_before``.
        """
        n_blocks = (ends + 63) // 64 - starts // 64
        blocks = concat_ranges(starts // 64, n_blocks)
        start_bit, end_bit = (
            np.clip(np.repeat(bound, n_blocks) - 64 * blocks, 0, 64)
            for bound in (starts, ends)
        )
        exact = _LOW_BIT_MASKS[end_bit] & ~_LOW_BIT_MASKS[start_bit]
        fuzzy = np.zeros(len(blocks), np.uint64)
        for position in range(len(self.bitsets) - 1):
            if position >= edit_before.min():
                exact[np.repeat(edit_before <= position, n_blocks)] = 0
            flat_indices = (
                np.repeat(
                    self.letters[query_ids, position] * self.bitsets.shape[2], n_blocks
                )
                + blocks
            )
            matches = self.bitsets[position].take(flat_indices)
            shifted = (
                self.bitsets[position + length_diff].take(flat_indices)
                if length_diff
                else matches
            )
            mismatches = exact & ~matches
            exact &= matches
            # In a longer string the edit is an insertion, so the query's current character still has to match.
            fuzzy = (
                (fuzzy | mismatches) & shifted
                if length_diff > 0
                else (fuzzy & shifted) | mismatches
            )
        min_ids = np.where(
            fuzzy > 0,
            64 * blocks + np.bitwise_count(~fuzzy & (fuzzy - _ONE)),
            NO_POSITION,
        )
        offsets = offsets_of(n_blocks)[:-1]
        return np.add.reduceat(
            np.bitwise_count(fuzzy), offsets, dtype=np.int64
        ), np.minimum.reduceat(min_ids, offsets)
