"""Helpers for processing Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_ROW_BYTES = 256


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, along with their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[values.offset]
    return np.frombuffer(data or b"", np.uint8)[start : start + offsets[-1]], offsets


def split_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at ``offsets`` into a binary array without copying. Inverse of :func:`flatten_strings`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lookup_or_append(known: pa.Array, values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Look up distinct ``values`` in a large ``known`` array, assigning new values the indices after its end.

    Returns the index of each value and the new values to append to ``known``.
    """
    value_indices = pc.index_in(known, values).fill_null(-1).to_numpy()
    matched = np.flatnonzero(value_indices >= 0)
    indices = np.full(len(values), -1)
    indices[value_indices[matched]] = matched
    missing = np.flatnonzero(indices < 0)
    indices[missing] = len(known) + np.arange(len(missing))
    return indices, values.take(missing)


def slice_text_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text``. Longer texts are kept whole."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // size), len(batch)]
        ):
            yield batch[start:end]


def map_text_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Batches],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to slices of about ``size`` bytes of ``text``. Longer texts are kept whole."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, size):
            yield from work(batch)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Batches],
    schema: str,
    order: Sequence[str] = (),
    size: int = 10_000,
) -> DataFrame:
    """Group by the non-null ``keys`` and apply ``work`` to sorted slices of about ``size`` rows of complete groups.

    Unlike ``applyInArrow``, this passes many small groups in a single call. The caller must bound the group size.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffered, last_key = [], None
        for batch in batches:
            for start in range(0, len(batch), size):
                chunk = batch.slice(start, size)
                key_columns = [chunk[key].to_numpy() for key in keys]
                last_group_start, key = find_run_starts(*key_columns)[-1], [
                    column[-1] for column in key_columns
                ]
                if key != last_key and (buffered or last_group_start):
                    yield from work(
                        pa.concat_batches([*buffered, chunk[:last_group_start]])
                    )
                    buffered = []
                buffered.append(chunk[last_group_start:])
                last_key = key
        if buffered:
            yield from work(pa.concat_batches(buffered))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


class _BroadcastWrapper:
    """Serializes a broadcast value with cloudpickle so that its code is shipped too, as it is for tasks."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size once to each Python worker. State it caches is reused by later tasks."""
    return spark.sparkContext.broadcast(_BroadcastWrapper(value))
