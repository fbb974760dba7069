"""Pack tokenized documents into as few fixed-capacity sequences as possible.

Only the histogram of piece lengths is collected to the driver, and it has at most one row per length. Bin packing the
histogram produces a list of slots, and the k-th piece of a given length is assigned to the k-th slot of that length.
The corpus is therefore packed globally, while each task holds only its own partition of the pieces.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_text_batches,
    broadcast_to_workers,
    concat_ranges,
)
from quaybook.llm.configurations import pack_histogram
from quaybook.llm.corpus import DOC_KEY, select_keyed_texts, stored
from quaybook.llm.word_encoder import WordEncoder
from quaybook.operators.ordered import running_sums

_PIECE_SCHEMA = "doc long, tag long, doc_id long, piece int, start long, length long, ids_crc32 long"
_SLICE_BYTES = 6 << 20


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    capacity: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of ``capacity`` tokens. The last may be shorter."""
    encoder = broadcast_to_workers(
        documents.sparkSession,
        WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, doc_offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4", copy=False)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        row = np.repeat(np.arange(len(batch)), piece_counts)
        piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(doc_offsets[row] + piece * capacity, len(ids))
        columns = {name: batch[name].take(row) for name in (*DOC_KEY, "doc_id")}
        columns |= {
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": np.diff(piece_offsets),
        }
        columns["ids_crc32"] = np.array(
            [*map(zlib.crc32, np.split(ids, piece_offsets[1:-1]))], np.int64
        )
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32), ids.astype(np.int32)
            )
        yield pa.record_batch(columns)

    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    return map_text_batches(
        select_keyed_texts(documents), split_batch, schema, size=_SLICE_BYTES
    )


def _build_slot_runs(bins: Counter) -> np.ndarray:
    """Return the first piece rank, first sequence id and offset of each bin configuration slot, sorted by length."""
    runs, sequence_id = [], 0
    for configuration, count in sorted(bins.items(), reverse=True):
        runs += [
            (length, sequence_id, offset, count)
            for length, offset in zip(configuration, lengths_to_offsets(configuration))
        ]
        sequence_id += count
    _, first_sequence_ids, offsets, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return np.stack([lengths_to_offsets(counts)[:-1], first_sequence_ids, offsets])


def assign_pieces_to_sequences(
    pieces: DataFrame, order: list[str], capacity: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``. ``order`` breaks ties."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = broadcast_to_workers(
        pieces.sparkSession, _build_slot_runs(pack_histogram(histogram))
    )

    def assign_slots(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_ranks, first_sequence_ids, offsets = slots.value
        for batch in batches:
            rank = batch["running_pieces"].to_numpy() - 1
            run_index = np.searchsorted(first_ranks, rank, "right") - 1
            assigned = batch.append_column(
                "sequence_id",
                pa.array(first_sequence_ids[run_index] + rank - first_ranks[run_index]),
            )
            yield assigned.append_column("offset", pa.array(offsets[run_index]))

    ranked = running_sums(
        pieces.withColumn("pieces", F.lit(1)), [], ["length", *order], ["pieces"]
    )
    ranked = ranked.select(*pieces.columns, "running_pieces")
    schema = ranked.withColumns(
        dict.fromkeys(("sequence_id", "offset"), F.lit(None).cast("long"))
    ).schema
    return ranked.mapInArrow(assign_slots, schema).drop("running_pieces")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, splitting only documents that are longer.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with ``eos_id``. Returns
    one row per piece with ``doc_id``, the ``piece`` index, its ``start`` in the document, ``length``, ``ids_crc32``,
    ``ids`` if ``with_ids`` is set, and its assigned ``sequence_id`` and ``offset``. The last two are zero-based and
    contiguous, and the assignment is deterministic.

    Null or blank text is encoded as ``eos_id`` alone. Every row is packed, including duplicates such as those produced
    by mixing, and null ids are preserved. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = stored(
        tokenize_and_split(documents, tokenizer_path, capacity, eos_id, with_ids)
    )
    return assign_pieces_to_sequences(pieces, ["tag", "doc", "piece"], capacity).drop(
        *DOC_KEY
    )


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed ``with_ids`` into one row per sequence, with its ``ids`` and the piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        *alias_columns(ids=F.flatten("pieces.ids"), lengths="pieces.length"),
    )
