"""Deep-shallow suffix sorting: multikey quicksort on the leading bytes, then blind tries to break remaining ties.

See Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm" (2004). Both phases process
all unsorted ranges of the suffix array at once, so each step is a single vectorized operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quaybook.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

SHALLOW_DEPTH = 16
_KEY_BYTES = 8


def _multikey_quicksort(
    data: np.ndarray,
    suffixes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of ``suffixes`` in place by their first ``limit`` bytes, using 8-byte keys. Return tied ranges."""
    keys = np.ndarray(max(len(data) - _KEY_BYTES + 1, 0), ">u8", data, strides=(1,))
    depths = np.zeros(len(starts), np.int64)
    tied_ranges = []
    rng = np.random.default_rng(0)
    while True:
        is_tied = (sizes > 1) & (depths >= limit)
        is_active = (sizes > 1) & (depths < limit)
        tied_ranges.append((starts[is_tied], sizes[is_tied]))
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(starts):
            return tuple(map(np.concatenate, zip(*tied_ranges)))
        indices = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = suffixes[indices]
        key = keys[positions + depths[range_ids]].astype(np.uint64)
        pivot = keys[suffixes[starts + rng.integers(sizes)] + depths].astype(np.uint64)[
            range_ids
        ]
        partition_ids = 3 * range_ids + (key >= pivot) + (key > pivot)
        suffixes[indices] = positions[np.argsort(partition_ids, kind="stable")]
        # Keys below or above the pivot are partitioned again at the same depth; equal keys advance to the next key.
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, _KEY_BYTES, 0]).ravel()


def _blind_trie_sort(
    tails: np.ndarray, suffixes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sort each tied range into the leaf order of its blind trie. Return a mask of suffixes equal to their predecessor.

    Nodes store no labels: a node is a range of suffixes, the depth of their first mismatch, and one child per byte at
    that depth. The tries are built top-down, one level at a time. Identical suffixes share a leaf.
    """
    is_duplicate = np.zeros(len(suffixes), bool)
    length = tails.shape[1]
    while len(starts):
        indices = concat_ranges(starts, sizes)
        node_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = suffixes[indices]
        mismatches = np.ones((len(indices), length + 1), bool)
        np.not_equal(
            tails[positions],
            tails[suffixes[starts][node_ids]],
            out=mismatches[:, :length],
        )
        depth = np.minimum.reduceat(
            mismatches.argmax(axis=1), lengths_to_offsets(sizes)[:-1]
        )[node_ids]
        is_internal = depth < length
        is_duplicate[indices[~is_internal & (indices != starts[node_ids])]] = True

        indices = indices[is_internal]
        positions = positions[is_internal]
        child_ids = 256 * node_ids[is_internal] + tails[positions, depth[is_internal]]
        order = np.argsort(child_ids, kind="stable")
        suffixes[indices] = positions[order]
        run_starts = find_run_starts(child_ids[order])
        sizes = np.diff(run_starts, append=len(indices))
        starts = indices[run_starts[sizes > 1]]
        sizes = sizes[sizes > 1]
    return is_duplicate


def sort_suffixes(
    data: np.ndarray,
    positions: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive groups of suffixes of the byte array ``data`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the concatenated suffix arrays of the groups, and a mask
    of the entries whose first ``depth`` bytes equal those of the previous entry.
    """
    suffixes = positions.copy()
    shallow_bytes = min(shallow_depth, depth - 1) // _KEY_BYTES * _KEY_BYTES
    tied_ranges = _multikey_quicksort(
        data, suffixes, lengths_to_offsets(group_sizes)[:-1], group_sizes, shallow_bytes
    )
    return suffixes, _blind_trie_sort(
        sliding_window_view(data[shallow_bytes:], depth - shallow_bytes),
        suffixes,
        *tied_ranges
    )
