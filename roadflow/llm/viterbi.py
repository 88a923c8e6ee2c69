"""Viterbi decoding of word labels, with a fixed penalty for each label change.

The algorithm takes one step per word, so texts are split into chunks and each step is vectorized across them. A
chunk starts from an estimate of its neighbour's boundary state and is rerun if that was wrong, so the result is
exact. The penalty caps score gaps between labels, so the initial state soon stops mattering and two passes
usually suffice.
"""

from collections.abc import Callable

import numpy as np

from roadflow.llm.words import concat_ranges

WORDS_PER_CHUNK = 512


def decode_labels(
    scores: np.ndarray,
    codes: np.ndarray,
    bounds: np.ndarray,
    penalty: float,
    stretch: int = WORDS_PER_CHUNK,
) -> np.ndarray:
    """Return the word labels that maximize the sum of ``scores[code, label]`` minus ``penalty`` per label change.

    ``bounds`` holds the word offsets of the texts, and ``stretch`` is the chunk size in words.
    """
    chunk_counts = -(-np.diff(bounds) // stretch)
    chunk_positions = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_starts = np.repeat(bounds[:-1], chunk_counts) + chunk_positions * stretch
    remaining = np.repeat(bounds[1:], chunk_counts) - chunk_starts
    lengths = np.minimum(remaining, stretch)
    chunk_idx = np.arange(len(chunk_starts))
    is_self_transition = np.empty((len(codes), scores.shape[1]), bool)
    best_labels = np.empty(len(codes), np.int64)
    labels = np.empty(len(codes), np.int64)
    last_labels = np.empty((len(chunk_starts), 1), np.int64)

    def get_step_indices(chunks: np.ndarray) -> list[np.ndarray]:
        """Return, for each step, the current word index in every chunk that has not yet ended."""
        active_counts = np.searchsorted(
            -lengths[chunks], -np.arange(lengths[chunks[0]])
        ).tolist()
        starts = chunk_starts[chunks]
        return [starts[:count] + step for step, count in enumerate(active_counts)]

    def run_forward(chunks: np.ndarray, relative_scores: np.ndarray) -> np.ndarray:
        """Extend each label's best path, storing its score relative to the best path overall."""
        for word_idx in get_step_indices(chunks):
            path_scores = relative_scores[: len(word_idx)]
            is_self_transition[word_idx] = path_scores >= -penalty
            np.maximum(path_scores, -penalty, out=path_scores)
            path_scores += scores[codes[word_idx]]
            best_labels[word_idx] = step_best = path_scores.argmax(axis=1)
            path_scores -= path_scores[chunk_idx[: len(word_idx)], step_best, None]
        last_labels[chunks, 0] = best_labels[chunk_starts[chunks] + lengths[chunks] - 1]
        return relative_scores

    def backtrack(chunks: np.ndarray, end_labels: np.ndarray) -> np.ndarray:
        for word_idx in reversed(get_step_indices(chunks)):
            labels[word_idx] = current = end_labels[: len(word_idx), 0]
            end_labels[: len(word_idx), 0] = np.where(
                is_self_transition[word_idx, current],
                current,
                best_labels[word_idx - 1],
            )
        return end_labels

    _run_until_converged(
        run_forward,
        np.zeros((len(chunk_starts), scores.shape[1])),
        np.where(remaining > stretch, chunk_idx + 1, -1),
        lengths,
    )
    _run_until_converged(
        backtrack,
        last_labels,
        np.where(chunk_positions > 0, chunk_idx - 1, -1),
        lengths,
    )
    return labels


def _run_until_converged(
    run_pass: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start_states: np.ndarray,
    successors: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Run chunks, longest first, until each has been run from its predecessor's end state."""
    pending = np.arange(len(start_states))
    while len(pending):
        pending = pending[np.argsort(-lengths[pending], kind="stable")]
        end_states = run_pass(pending, start_states[pending])
        next_chunks = successors[pending]
        changed = (next_chunks >= 0) & (start_states[next_chunks] != end_states).any(
            axis=1
        )
        pending = next_chunks[changed]
        start_states[pending] = end_states[changed]
