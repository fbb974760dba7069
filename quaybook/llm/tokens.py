"""Count tokens with a compiled transducer, composing per-chunk state maps with a parallel prefix scan.

Texts are split into fixed-length chunks that are processed in lockstep. A chunk's state map gives the exit state and
token count for each possible entry state. Map composition is associative, so a scan of logarithmic depth yields the
cumulative count at every chunk, whether the chunks come from many texts or a single long one.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    broadcast_to_workers,
)
from quaybook.llm.corpus import select_keyed_texts
from quaybook.llm.transducer import END, START, TokenTransducer

CHUNK = 128
TRANSITIONS_IN_MEMORY = 1_000_000
_LANES = 1 << 14
_WARMUP_LENGTH = 16


def _run_transducer(
    transducer: TokenTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, symbols)
        counts += emitted
    return states, counts


def compute_state_maps(
    transducer: TokenTransducer, initial_state: int, chunks: np.ndarray
) -> np.ndarray:
    """Compute entry states, exit states and token counts of consecutive chunks: a row per chunk, a column per entry.

    The state usually depends only on recent input, so the end of the previous chunk almost always predicts a chunk's
    entry state. Entries are added until every exit state is an entry state of the next chunk. Each new state is also
    tried on a lookahead window that doubles every round, so the maps converge in a few rounds even when the state
    depends on distant input, as in a long run of one character. Unused entries are -1.
    """
    predicted = _run_transducer(
        transducer, np.full(len(chunks) - 1, START), chunks[:-1, -_WARMUP_LENGTH:]
    )[0]
    entries = np.concatenate([[initial_state], predicted])
    maps = np.stack([entries, *_run_transducer(transducer, entries, chunks)])[
        :, :, None
    ]
    lookahead = 1
    while True:
        entries, exits, _ = maps
        unmatched = (exits[:-1] >= 0) & (
            exits[:-1, :, None] != entries[1:, None, :]
        ).all(axis=2)
        if not unmatched.any():
            return maps
        candidates = defaultdict(lambda: np.zeros(len(chunks), bool))
        for row, state in zip(
            np.nonzero(unmatched)[0] + 1, exits[:-1][unmatched].tolist()
        ):
            candidates[state][row : row + lookahead] = True
        rows = []
        columns = []
        states = []
        num_entries = (entries >= 0).sum(axis=1)
        for state, chunk_mask in candidates.items():
            new_rows = np.flatnonzero(chunk_mask)
            new_rows = new_rows[(entries[new_rows] != state).all(axis=1)]
            rows = [*rows, *new_rows]
            columns = [*columns, *num_entries[new_rows]]
            states = [*states, *[state] * len(new_rows)]
            num_entries[new_rows] += 1
        maps = np.pad(
            maps,
            [(0, 0), (0, 0), (0, num_entries.max() - maps.shape[2])],
            constant_values=-1,
        )
        maps[:, rows, columns] = states, *_run_transducer(
            transducer, np.array(states), chunks[rows]
        )
        lookahead *= 2


def prefix_scan(
    successors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps (an inclusive scan).

    Map ``i`` takes entry ``j`` to entry ``successors[i, j]`` and emits ``counts[i, j]`` tokens.
    """
    successors = successors.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(successors):
        intermediate = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], intermediate, axis=1
        )
        stride *= 2
    return successors, counts


def count_tokens_per_text(
    transducer: TokenTransducer,
    texts: Sequence[str],
    chunk: int = CHUNK,
    lanes: int = _LANES,
) -> np.ndarray:
    """Return the token count of each text. Each text is padded to a multiple of ``chunk`` with at least one ``END``."""
    offsets = lengths_to_offsets([len(text) // chunk + 1 for text in texts])
    symbols = np.full(offsets[-1] * chunk, END, np.int32)
    for start, text in zip(offsets * chunk, texts):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<i4"
        )
    totals = np.zeros(offsets[-1] + 1, np.int64)
    state = START
    for start in range(0, offsets[-1], lanes):
        if len(transducer) > TRANSITIONS_IN_MEMORY:
            state = transducer.restart(state)
        entries, exits, counts = compute_state_maps(
            transducer, state, symbols.reshape(-1, chunk)[start : start + lanes]
        )
        next_entries = np.concatenate([entries[1:], exits[-1:]])
        successors, counts = prefix_scan(
            (exits[:, :, None] == next_entries[:, None, :]).argmax(axis=2), counts
        )
        totals[start + 1 : start + 1 + lanes] = totals[start] + counts[:, 0]
        state = exits[-1, successors[-1, 0]]
    return np.diff(totals[offsets])


def count_tokens(documents: DataFrame, tokenizer: str | PathLike) -> DataFrame:
    """Compute each text's exact token count under the byte-level BPE file ``tokenizer``, without materializing tokens.

    No special tokens are added, no truncation or padding is applied, and a special token inside a text counts as one
    token. Only the driver reads the file. Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row. A null text
    has zero bytes and tokens, and invalid UTF-8 is counted as replacement characters. Rows are processed independently,
    so null ids and duplicate rows need no special handling. An empty input produces no rows, and other columns are
    ignored.
    """
    transducer = broadcast_to_workers(
        documents.sparkSession,
        TokenTransducer(Path(tokenizer).read_text(encoding="utf-8")),
    )

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [
            text.decode(errors="replace")
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(count_tokens_per_text(transducer.value, texts))
        )

    texts_df = select_keyed_texts(documents).select(
        "doc_id", *alias_columns(n_bytes=F.octet_length("text").cast("long")), "text"
    )
    return map_text_batches(
        texts_df,
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        size=CHUNK * _LANES,
    )
