"""Link every seed in a corpus to its first occurrence, producing one link per repeat regardless of seed frequency.

Documents are numbered in corpus order. A *slice* is a contiguous range of documents, identified by its first number.
A seed is located by its ``row`` in the slice and its position (``spot``) in that row. There are as many seeds as words,
so each slice shuffles one packed row of seeds per hash bucket and receives one packed row of links in return. Seeds
are deduplicated within a slice before the shuffle, and local duplicates are linked to the slice's first occurrence.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quaybook.llm.batches import (
    Batches,
    split_buffer,
    flatten_strings,
    map_groups,
    find_run_starts,
)
from quaybook.llm.corpus import stored

PACKED_SEED_SCHEMA = "bucket long, slice long, seeds binary, links binary"
PACK_BATCH_SIZE = 16

_SEED_DTYPE = np.dtype([("hash", "<u8"), ("row", "<u2"), ("spot", "<u4")])
_LINK_DTYPE = np.dtype(
    [("row", "<u2"), ("spot", "<u4"), ("source", "<i8"), ("source_spot", "<u4")]
)


def _pack_records(
    dtype: np.dtype, offsets: np.ndarray, *columns: np.ndarray
) -> pa.Array:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return split_buffer(records.view(np.uint8), offsets * dtype.itemsize).cast(
        pa.binary()
    )


def pack_seeds(
    slice_id: int,
    hashes: np.ndarray,
    rows: np.ndarray,
    positions: np.ndarray,
    buckets: int,
) -> Batches:
    """Pack a slice's seeds, given in text order, into ``PACKED_SEED_SCHEMA`` rows. ``slice_id`` is its first document."""
    if not len(hashes):
        return
    order = np.argsort(hashes)
    run_starts = find_run_starts(hashes[order])
    unique_idx = np.minimum.reduceat(order, run_starts)
    first_idx = np.repeat(unique_idx, np.diff(run_starts, append=len(order)))
    duplicate_idx = order[order != first_idx]
    first_idx = first_idx[order != first_idx]
    bucket_ids = (
        (hashes[unique_idx] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).view(np.int64)
    seed_offsets = np.append(find_run_starts(bucket_ids), len(unique_idx))
    # Attach all intra-slice links to just one of the slice's packed rows.
    link_offsets = (
        np.arange(len(seed_offsets)) > int(hashes[0]) % (len(seed_offsets) - 1)
    ) * len(duplicate_idx)
    seeds = _pack_records(
        _SEED_DTYPE,
        seed_offsets,
        hashes[unique_idx],
        rows[unique_idx],
        positions[unique_idx],
    )
    links = _pack_records(
        _LINK_DTYPE,
        link_offsets,
        rows[duplicate_idx],
        positions[duplicate_idx],
        slice_id + rows[first_idx],
        positions[first_idx],
    )
    key_columns = {
        "bucket": bucket_ids[seed_offsets[:-1]],
        "slice": np.full(len(seeds), slice_id),
    }
    yield pa.record_batch(key_columns | {"seeds": seeds, "links": links})


def _build_link_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield batch.select(["slice", "links"])
    data, offsets = flatten_strings(batch["seeds"])
    seeds = data.view(_SEED_DTYPE)
    offsets = offsets // _SEED_DTYPE.itemsize
    hashes = seeds["hash"].copy()
    order = np.argsort(hashes)
    matches_next = np.diff(hashes[order]) == 0
    shared_idx = order[np.append(matches_next, False) | np.append(False, matches_next)]
    if not len(shared_idx):
        return
    doc_numbers = (
        np.repeat(batch["slice"].to_numpy(), np.diff(offsets))[shared_idx]
        + seeds["row"][shared_idx]
    )
    run_starts = find_run_starts(hashes[shared_idx])
    run_lengths = np.diff(run_starts, append=len(shared_idx))
    sources = np.repeat(np.minimum.reduceat(doc_numbers, run_starts), run_lengths)
    source_positions = np.repeat(
        seeds["spot"][shared_idx[doc_numbers == sources]], run_lengths
    )
    duplicate_idx = np.flatnonzero(doc_numbers != sources)
    duplicate_idx = duplicate_idx[np.argsort(shared_idx[duplicate_idx])]
    seed_idx = shared_idx[duplicate_idx]
    columns = (
        seeds["row"][seed_idx],
        seeds["spot"][seed_idx],
        sources[duplicate_idx],
        source_positions[duplicate_idx],
    )
    yield pa.record_batch(
        {
            "slice": batch["slice"],
            "links": _pack_records(
                _LINK_DTYPE, np.searchsorted(seed_idx, offsets), *columns
            ),
        }
    )


def link_seeds(packed_seeds: DataFrame) -> DataFrame:
    """Compute packed ``links`` from ``PACKED_SEED_SCHEMA`` rows. Group the result by ``slice`` for :func:`unpack_links`."""
    links_df = map_groups(
        packed_seeds,
        ["bucket"],
        _build_link_batches,
        "slice long, links binary",
        size=PACK_BATCH_SIZE,
    )
    return stored(links_df.filter("length(links) > 0"))


def unpack_links(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each slice's ID with the rows, positions, sources and source positions of its links, in text order."""
    slice_ids = batch["slice"].to_numpy()
    for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
        slice_id, links = int(slice_ids[start]), flatten_strings(
            batch["links"][start:end]
        )[0].view(_LINK_DTYPE)
        link_keys = links["row"].astype(np.int64) << 32 | links["spot"]
        order = np.argsort(link_keys)
        rows, positions, sources, source_positions = (
            links[name][order].astype(np.int64) for name in _LINK_DTYPE.names
        )
        link_keys = link_keys[order]
        local_idx = np.flatnonzero(sources >= slice_id)
        source_keys = sources[local_idx] - slice_id << 32 | source_positions[local_idx]
        parent_idx = np.minimum(
            np.searchsorted(link_keys, source_keys), len(link_keys) - 1
        )
        local_idx = local_idx[link_keys[parent_idx] == source_keys]
        parent_idx = parent_idx[link_keys[parent_idx] == source_keys]
        sources[local_idx], source_positions[local_idx] = (
            sources[parent_idx],
            source_positions[parent_idx],
        )
        yield slice_id, rows, positions, sources, source_positions
