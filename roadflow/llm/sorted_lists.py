"""Per-task no-random-access (NRA) top-k search (Fagin, Lotem and Naor, 'Optimal aggregation algorithms', 2001).

Each dimension of the candidate vectors is stored as a sorted list. A small batch of queries scans all lists
inward from both ends, accumulating partial scores for the candidates. Any unseen component lies between the
values at the two scan positions, which gives a lower and an upper bound on each candidate's score. Candidates
whose upper bound is below the k-th best lower bound are pruned. A query stops early once only k candidates
remain, without reading the rest of the lists.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FIRST_STEP = 1 / 256


@dataclass(frozen=True)
class SortedLists:
    """Per-dimension sorted index of candidate vectors.

    Column ``d`` of ``values`` holds dimension ``d`` in ascending order; ``owners`` holds each value's vector index.
    """

    owners: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "SortedLists":
        """Build the sorted lists from a matrix with one vector per row."""
        order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        return cls(order, np.take_along_axis(vectors, order, 0))

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan inward from both ends, yielding vector indices, values, and the bounds on all unread values.

        The step size doubles until half of each list is read, then each step reads half of the remainder.
        """
        low, high = 0, len(self.owners)
        while low < high:
            step = max(1, min(low or int(high * _FIRST_STEP), (high - low) // 4))
            positions = np.r_[low : low + step, max(high - step, low + step) : high]
            low, high = low + step, high - step
            yield self.owners[positions], self.values[positions], self.values[
                [low - 1, high]
            ]

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` candidates, unordered, and the fraction of entries it scanned.

        Ties go to the lower candidate index. Sums use the dtype of ``queries``, which must represent them exactly.
        """
        count, dimensions = self.owners.shape
        top_k = np.empty((len(queries), k), np.int64)
        scan_fractions = np.empty(len(queries))
        entries_read = 0
        pending = np.arange(len(queries))
        candidates = np.arange(count)
        rows = np.arange(count)
        # Scale the scores so that the candidate index can be added as a unique tie-breaker.
        weights = queries * count
        partial_scores = np.tile(
            candidates[::-1].astype(queries.dtype), (len(queries), 1)
        )
        unseen = np.ones((count, dimensions), queries.dtype)
        for vector_idx, values, bounds in self.read():
            entries_read += vector_idx.size
            entry, dimension = np.nonzero(rows[vector_idx] >= 0)
            cells = rows[vector_idx[entry, dimension]], dimension
            new_values = np.zeros_like(unseen)
            new_values[cells], unseen[cells] = (
                cast_integers(values[entry, dimension], queries.dtype),
                0,
            )
            partial_scores += weights @ new_values.T
            min_contrib, max_contrib = np.sort(
                weights * cast_integers(bounds, queries.dtype)[:, None], axis=0
            )
            # Pruning achieves little until some lower bound can reach the upper bound of an entirely unseen candidate.
            can_prune = partial_scores.max(axis=1) + np.maximum(min_contrib, 0).sum(
                axis=1
            ) >= max_contrib.sum(axis=1)
            if entries_read < self.owners.size and not can_prune.any():
                continue
            lower = partial_scores + min_contrib @ unseen.T
            upper = partial_scores + max_contrib @ unseen.T
            is_viable = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
            done = is_viable.sum(axis=1) == k
            top_k[pending[done]] = candidates[np.nonzero(is_viable[done])[1]].reshape(
                -1, k
            )
            scan_fractions[pending[done]] = entries_read / self.owners.size
            if done.all():
                break
            keep = is_viable[~done].any(axis=0)
            pending = pending[~done]
            weights = weights[~done]
            partial_scores = partial_scores[~done].compress(keep, axis=1)
            rows[candidates] = np.where(keep, np.cumsum(keep) - 1, -1)
            candidates = candidates[keep]
            unseen = unseen[keep]
        return top_k, scan_fractions


def cast_integers(values: np.ndarray, dtype: np.dtype | type) -> np.ndarray:
    """Cast integer values to a float dtype or, for ``object``, to arbitrary-precision Python integers."""
    return (
        np.frompyfunc(int, 1, 1)(values)
        if np.dtype(dtype).hasobject
        else values.astype(dtype, copy=False)
    )
