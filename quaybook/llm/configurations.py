"""Bin packing over a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the fractional number of bins needed to
cover the histogram (Gilmore and Gomory, 1961). It is solved by multiplicative weights (Plotkin, Shmoys and Tardos,
1995): each length has a price that decays exponentially with its coverage, and each step adds a small amount of the
highest-priced configuration, found with a knapsack table. Runtime depends on the capacity, not on the item counts.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

BinConfiguration = tuple[int, ...]

SHARPNESS_LEVELS = (0.25, 1, 4)
GAP_TOLERANCE = 0.001
STEP_SIZE = 0.25
_STEPS_PER_TABLE = 256
_TOLERANCE = 0.008
_LEFT_OVER, _FEW_PIECES = 0.02, 200


def build_knapsack_table(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the best unbounded knapsack value for each size from 0 to ``capacity``. ``lengths`` must be ascending."""
    table = np.zeros(capacity + 1)
    for length, price in zip(lengths.tolist(), prices.tolist()):
        # Skip lengths dominated by shorter ones. Power-of-two multiples combine into any number of copies.
        if price > table[length]:
            while length <= capacity:
                np.maximum(table[length:], table[:-length] + price, out=table[length:])
                length, price = 2 * length, 2 * price
    return table


def _backtrack_knapsack(
    first_idx: int,
    lengths: np.ndarray,
    prices: np.ndarray,
    table: np.ndarray,
    counts: np.ndarray,
) -> Counter:
    """Backtrack from item ``first_idx`` and return the number of copies per length index, capped by ``counts``."""
    selected = Counter()
    free_space = len(table) - 1
    prices = prices.copy()
    idx = first_idx
    while prices[idx] >= 0:
        selected[idx] += 1
        free_space -= lengths[idx]
        if selected[idx] >= counts[idx]:
            prices[idx] = -np.inf
        if not (num_fitting := lengths.searchsorted(free_space, "right")):
            break
        idx = int(
            (prices[:num_fitting] + table[free_space - lengths[:num_fitting]]).argmax()
        )
    return selected


def solve_fractional_packing(
    histogram: np.ndarray,
    sharpness: float = SHARPNESS_LEVELS[0],
    step_size: float = STEP_SIZE,
) -> Counter:
    """Return fractional bin counts per configuration that cover ``histogram`` (item counts by length, up to capacity).

    Each price starts at the length itself and decays by a factor of ``exp(-sharpness)`` on the way to full coverage.
    A step covers at most the fraction ``step_size`` of any length. A knapsack table is reused across steps as long as
    their configurations are close to its optimum.
    """
    lengths = np.flatnonzero(histogram)
    capacity = len(histogram) - 1
    bins = Counter()
    counts, coverage = histogram[lengths], np.zeros(len(lengths))
    while len(lengths):
        prices = lengths * np.exp(sharpness * (coverage.min() - coverage))
        table = build_knapsack_table(lengths, prices, capacity)
        threshold = table[capacity] / (1 + _TOLERANCE * sharpness**2)
        candidates = np.flatnonzero(prices + table[capacity - lengths] >= threshold)[
            ::-1
        ]
        for iteration, first_idx in enumerate(
            candidates[:: len(candidates) // _STEPS_PER_TABLE + 1].tolist()
        ):
            selected = _backtrack_knapsack(first_idx, lengths, prices, table, counts)
            if (
                iteration
                and sum(prices[idx] * selected[idx] for idx in selected) < threshold
            ):
                continue
            num_bins = min(
                min(step_size, 1 - coverage[idx]) * counts[idx] / selected[idx]
                for idx in selected
            )
            bins[
                tuple(sorted(lengths[list(selected.elements())].tolist(), reverse=True))
            ] += num_bins
            for idx, copies in selected.items():
                coverage[idx] += (delta := num_bins * copies / counts[idx])
                prices[idx] = (
                    prices[idx] * np.exp(-sharpness * delta)
                    if coverage[idx] < 1 - 1e-9
                    else -np.inf
                )
        is_active = prices >= 0
        lengths, counts, coverage = (
            lengths[is_active],
            counts[is_active],
            coverage[is_active],
        )
    return bins


def _round_bin_counts(fractional: Counter, remaining: np.ndarray) -> Counter:
    """Round bin counts to integers, subtracting the packed items from ``remaining`` in place.

    Integer parts are allocated first, then one bin for each fractional part above 0.5, as far as items are available.
    """
    requested = [
        (configuration, int(num_bins + 1e-9))
        for configuration, num_bins in fractional.items()
    ]
    by_fraction = sorted(
        fractional, key=lambda configuration: -(fractional[configuration] % 1)
    )
    requested += [
        (configuration, 1)
        for configuration in by_fraction
        if fractional[configuration] % 1 > 0.5
    ]
    bins = Counter()
    for configuration, num_bins in requested:
        if num_bins and (
            num_bins := min(
                num_bins,
                *(int(remaining[n]) // k for n, k in Counter(configuration).items()),
            )
        ):
            bins[configuration] += num_bins
            np.subtract.at(remaining, list(configuration), num_bins)
    return bins


def best_fit_decreasing(bins: Counter, remaining: np.ndarray) -> Counter:
    """Pack the ``remaining`` items, longest first, each into the fullest bin it fits in, or else into a new bin."""
    capacity = len(remaining) - 1
    by_free_space = sorted(
        (capacity - sum(configuration), configuration, num_bins)
        for configuration, num_bins in bins.items()
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_items = int(remaining[length])
        while num_items:
            idx = bisect_left(by_free_space, (length,))
            free_space, configuration, num_bins = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, (), num_items)
            )
            per_bin = min(free_space // length, num_items)
            num_filled = min(num_bins, num_items // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    configuration + (length,) * per_bin,
                    num_filled,
                ),
            )
            if configuration and num_bins > num_filled:
                insort(
                    by_free_space, (free_space, configuration, num_bins - num_filled)
                )
            num_items -= per_bin * num_filled
    packed = Counter()
    for _, configuration, num_bins in by_free_space:
        packed[tuple(sorted(configuration, reverse=True))] += num_bins
    return packed


def dual_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the bin count from dual-feasible prices (no configuration is worth more than one bin).

    For each threshold, an item that leaves less free space than the threshold is priced as a full bin, an item shorter
    than the threshold at zero, and any other item at its length (Martello and Toth, 1990).
    """
    capacity = len(histogram) - 1
    counts = histogram.astype(object)
    cum_count, cum_volume = (
        np.append(0, np.cumsum(values))
        for values in (counts, counts * np.arange(capacity + 1))
    )
    threshold = np.arange(capacity // 2 + 1)
    total_price = (
        capacity * (cum_count[-1] - cum_count[capacity - threshold + 1])
        + cum_volume[capacity - threshold + 1]
        - cum_volume[threshold]
    )
    return -(-total_price.max() // capacity)


def solve_rounded_packing(
    histogram: np.ndarray, sharpness: float
) -> tuple[Counter, np.ndarray]:
    """Iteratively round the LP solution, returning integer bin counts and a histogram of the few unpacked items.

    Each iteration rounds every configuration and re-solves the LP for the remaining items. While many items of distinct
    lengths remain, small steps would produce no fraction large enough to round up, so a step size of 1 is used.
    """
    bins = Counter()
    remaining = histogram.copy()
    step_size = STEP_SIZE
    while rounded := _round_bin_counts(
        solve_fractional_packing(remaining, sharpness, step_size), remaining
    ):
        bins = bins + rounded
        step_size = STEP_SIZE if remaining.sum() <= _FEW_PIECES else 1
        if remaining.sum() <= _LEFT_OVER * histogram[:-1].sum():
            break
    return bins, remaining


def pack_histogram(histogram: np.ndarray) -> Counter:
    """Return integer bin counts per configuration that hold exactly the items of ``histogram``.

    Low sharpness finds full bins where the lengths allow it, and high sharpness finds the best trade-off where they do
    not. Sharpness is increased until a packing is within ``GAP_TOLERANCE`` of the dual bound. Items left after rounding
    are packed by best-fit decreasing.
    """
    packings = []
    target_bins = (1 + GAP_TOLERANCE) * dual_lower_bound(histogram)
    for sharpness in SHARPNESS_LEVELS:
        packings.append(
            best_fit_decreasing(*solve_rounded_packing(histogram, sharpness))
        )
        if packings[-1].total() <= target_bins:
            break
    return min(packings, key=Counter.total)
