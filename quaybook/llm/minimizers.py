"""Minimizers: a sparse sample of n-grams in which identical text windows always select the same n-gram.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(2**32 - 1)
_WINDOW_BATCH_SIZE = 1 << 15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Positions are symbol offsets from the start of the text."""

    row: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    position: np.ndarray
    gram_hash: np.ndarray


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the offsets at which to combine two spans in order to grow a span from one symbol to ``length``."""
    span = 1
    while span < length:
        yield (step := min(span, length - span))
        span += step


def _mix_hashes(values: np.ndarray, level: int) -> np.ndarray:
    mixed = values * np.uint64(pow(_GOLDEN_RATIO_64, level + 1, 2**64))
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` symbols."""
    hashes = symbols.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(length), 1):
        combined = _mix_hashes(hashes[:-step], level)
        combined += hashes[step:]
        hashes = combined
    return _mix_hashes(hashes, 0)


def _block_minimizers(
    symbols: np.ndarray,
    text_offsets: np.ndarray,
    block_start: int,
    ngram_size: int,
    window_size: int,
) -> MinimizerRuns:
    hashes = hash_ngrams(
        symbols[block_start : block_start + _WINDOW_BATCH_SIZE + window_size - 1],
        ngram_size,
    )
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size - ngram_size + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    run_bounds = np.concatenate(
        [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
    )
    positions = (minima[run_bounds[:-1]] & _LOW_32_MASK).astype(np.int64)
    row = np.searchsorted(text_offsets, block_start + positions, "right") - 1
    text_start = text_offsets[row] - block_start
    first_window = np.maximum(run_bounds[:-1], text_start)
    window_counts = (
        np.minimum(
            run_bounds[1:], text_offsets[row + 1] - block_start - window_size + 1
        )
        - first_window
    )
    runs = (
        row,
        first_window - text_start,
        window_counts,
        positions - text_start,
        hashes[positions].view(np.int64),
    )
    return MinimizerRuns(*(column[window_counts > 0] for column in runs))


def compute_minimizers(
    symbols: np.ndarray, text_offsets: np.ndarray, ngram_size: int, window_size: int
) -> Iterator[MinimizerRuns]:
    """Yield the leftmost minimum-hash n-gram of every window of ``window_size`` symbols within a single text.

    ``symbols`` holds the concatenated texts, delimited by ``text_offsets``. Results are yielded in batches of bounded
    size, and a run may be split in two.
    """
    buffer, buffered_runs = [], 0
    for block_start in range(0, len(symbols) - window_size + 1, _WINDOW_BATCH_SIZE):
        buffer.append(
            _block_minimizers(
                symbols, text_offsets, block_start, ngram_size, window_size
            )
        )
        buffered_runs += len(buffer[-1].row)
        if buffered_runs >= _WINDOW_BATCH_SIZE:
            yield MinimizerRuns(*map(np.concatenate, zip(*buffer)))
            buffer, buffered_runs = [], 0
    if buffered_runs:
        yield MinimizerRuns(*map(np.concatenate, zip(*buffer)))
