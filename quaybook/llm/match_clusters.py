"""Build candidate match clusters for alignment, and compound seeds, from the seed links of a slice.

The earliest document containing a seed may share nothing else with the surrounding passage. When a passage's seeds link
to several such documents, the passage is *fragmented*: its seeds are linked, but not to one span of one source. Its
true source is fragmented in the same way. Nearby seeds in a fragmented region are therefore combined into rarer
compound seeds, which are linked in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa

from quaybook.llm.batches import Batches, split_buffer, find_run_starts
from quaybook.llm.chaining import GAP_COST
from quaybook.llm.minimizers import hash_ngrams
from quaybook.llm.seed_links import pack_seeds, unpack_links

if TYPE_CHECKING:
    from quaybook.llm.passages import PassageConfig

CLUSTER_SCHEMA = "number long, source long, matches binary, start long, end long, low long, high long, likely boolean"
"""Matches between a document and a source, as triples of 32-bit integers, and their word range in each text."""

KIND_BITS = 3
"""Number of low bits in a seed location that hold the compound seed kind. The high bits hold its first word's index."""

_SKIP_DISTANCES = (0, 1, 2)
_POSITION_MASK = 2**32 - 1


class _MatchRuns(NamedTuple):
    """Exact matches of ``length`` words that start at ``at`` and are offset by ``shift`` words in ``source``.

    ``at`` packs the row index into the high bits and the word position into the low 32 bits.
    """

    at: np.ndarray
    length: np.ndarray
    source: np.ndarray
    shift: np.ndarray

    def take(self, selector: np.ndarray) -> _MatchRuns:
        return _MatchRuns(*(column[selector] for column in self))


def _merge_links_into_runs(
    positions: np.ndarray, source: np.ndarray, shift: np.ndarray, seed_words: int
) -> _MatchRuns:
    """Merge links that overlap or are adjacent in both texts, and return the runs in text order."""
    run_starts = find_run_starts(source, shift, positions - np.arange(len(positions)))
    runs = _MatchRuns(
        positions[run_starts],
        np.diff(run_starts, append=len(positions)) + seed_words - 1,
        source[run_starts],
        shift[run_starts],
    )
    runs = runs.take(np.lexsort((runs.shift, runs.source)))
    ends = runs.at + runs.length
    run_starts = find_run_starts(
        runs.source, runs.shift, np.cumsum(runs.at > np.append(0, ends[:-1]))
    )
    merged = runs.take(run_starts)._replace(
        length=np.maximum.reduceat(ends, run_starts) - runs.at[run_starts]
    )
    return merged.take(np.argsort(merged.at, kind="stable"))


def _is_significant_match(runs: _MatchRuns, rule: PassageConfig) -> np.ndarray:
    """Flag matches that contain three seeds or have another match with the same source nearby in both texts.

    Unrelated texts share isolated phrases, whereas a 50-word passage with 10 edits shares at least seven seeds with its
    source.
    """
    order = np.argsort(runs.source, kind="stable")
    positions, length, source, shift = runs.take(order)
    is_near_next = (np.diff(source) == 0) & (
        np.diff(positions) <= length[:-1] + rule.min_words
    )
    is_near_next &= np.abs(np.diff(shift)) <= rule.min_words // 2
    is_significant = runs.length >= rule.seed_words + min(rule.sure_seeds, 3) - 1
    is_significant[order[:-1][is_near_next]] = is_significant[
        order[1:][is_near_next]
    ] = True
    return is_significant


def _cluster_matches(
    first_doc: int, runs: _MatchRuns, likely: bool
) -> Iterator[pa.RecordBatch]:
    """Group matches by document and earlier source, splitting where the gap cost exceeds any possible chain score."""
    runs = runs.take(runs.source != first_doc + (runs.at >> 32))
    if not len(runs.at):
        return
    positions, length, source, shift = runs.take(
        np.lexsort(
            ((runs.at & _POSITION_MASK) + runs.shift, runs.source, runs.at >> 32)
        )
    )
    doc_number = first_doc + (positions >> 32)
    start = positions & _POSITION_MASK
    pair_starts = find_run_starts(doc_number, source)
    pair_ids = np.repeat(
        np.arange(len(pair_starts)), np.diff(pair_starts, append=len(positions))
    )
    source_positions = pair_ids << 40 | start + shift
    gaps = source_positions[1:] - np.maximum.accumulate(source_positions + length)[:-1]
    cluster_starts = find_run_starts(
        pair_ids,
        np.cumsum(
            np.append(
                0,
                2 * GAP_COST * gaps
                > np.add.reduceat(length, pair_starts)[pair_ids[1:]],
            )
        ),
    )
    triples = np.stack([start, start + shift, length], 1).astype("<i4")
    matches = split_buffer(
        triples, np.append(cluster_starts, len(positions)) * triples[0].nbytes
    ).cast(pa.binary())
    columns = {
        "number": doc_number[cluster_starts],
        "source": source[cluster_starts],
        "matches": matches,
    }
    for min_col, max_col, starts in ("start", "end", start), (
        "low",
        "high",
        start + shift,
    ):
        columns |= {
            min_col: np.minimum.reduceat(starts, cluster_starts),
            max_col: np.maximum.reduceat(starts + length, cluster_starts),
        }
    yield pa.record_batch(columns | {"likely": np.full(len(cluster_starts), likely)})


def _downsample_periodic_seeds(
    links: np.ndarray, hashes: np.ndarray, positions: np.ndarray, rule: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Deduplicate compound seeds within each passage-length window.

    Periodic text repeats the same compound seed every period, and one per window is enough to find the source.
    """
    _, first_indices = np.unique(
        hashes + (positions[links] // rule.min_words).view(np.uint64), return_index=True
    )
    return links[first_indices], hashes[first_indices]


def _build_compound_seeds(
    positions: np.ndarray, seed_ids: np.ndarray, runs: _MatchRuns, rule: PassageConfig
) -> list[tuple[np.ndarray, ...]]:
    """Return the starting link indices and hashes for each kind of compound seed. ``seed_ids`` identify linked seeds.

    The kinds are seed pairs with up to two words skipped between them, which match across an edit, and spans in which
    every seed is linked. The last kind is as long as a passage. Compound seeds contained in a single match add no
    information and are omitted.
    """
    seed_words, compounds = rule.seed_words, []
    matched_words = (
        np.maximum.accumulate(runs.at + runs.length)[
            np.searchsorted(runs.at, positions, "right") - 1
        ]
        - positions
    )
    for skip in _SKIP_DISTANCES:
        left = np.flatnonzero(matched_words < 2 * seed_words + skip)
        right = np.minimum(
            np.searchsorted(positions, positions[left] + seed_words + skip),
            len(positions) - 1,
        )
        is_paired = positions[right] == positions[left] + seed_words + skip
        pairs = np.stack(
            [seed_ids[left[is_paired]], seed_ids[right[is_paired]]], 1
        ).ravel()
        compounds.append((left[is_paired], hash_ngrams(pairs, 2)[::2]))
    for span_words in min(4 * seed_words, rule.min_words), rule.min_words:
        last_positions = positions.take(
            np.arange(len(positions)) + span_words - seed_words, mode="clip"
        )
        span_starts = np.flatnonzero(
            (matched_words < span_words)
            & (last_positions == positions + span_words - seed_words)
        )
        span_starts = span_starts[
            span_starts + span_words - seed_words < len(positions)
        ]
        compounds.append(
            (
                span_starts,
                ~hash_ngrams(seed_ids, span_words - seed_words + 1)[span_starts],
            )
        )
    return [
        *(
            _downsample_periodic_seeds(links, hashes, positions, rule)
            for links, hashes in compounds[:-1]
        ),
        compounds[-1],
    ]


def _pad_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    existing_names = batch.schema.names
    columns = [
        (
            batch[field.name]
            if field.name in existing_names
            else pa.nulls(len(batch), field.type)
        )
        for field in schema
    ]
    return pa.record_batch(columns, schema)


def plain_clusters(
    batch: pa.RecordBatch, rule: PassageConfig, buckets: int, schema: pa.Schema
) -> Batches:
    """Yield ``CLUSTER_SCHEMA`` rows and packed compound seeds for complete slices of links, padded to ``schema``.

    An isolated match is kept, with ``likely`` set to false, only inside a fragmented region as long as a passage, where
    it may be the only evidence of a duplicate.
    """
    for first_doc, row, location, source, source_location in unpack_links(batch):
        positions = row << 32 | location >> KIND_BITS
        runs = _merge_links_into_runs(
            positions, source, source_location - location >> KIND_BITS, rule.seed_words
        )
        # Equal seeds share the same first occurrence, so its location can be hashed in place of the words.
        seed_ids = hash_ngrams(np.stack([source, source_location], 1).ravel(), 2)[::2]
        compounds = _build_compound_seeds(positions, seed_ids, runs, rule)
        fragmented_starts = np.append(positions[compounds[-1][0]], 2**62)
        is_significant = _is_significant_match(runs, rule)
        nearest_start = fragmented_starts[
            np.searchsorted(
                fragmented_starts, runs.at + rule.seed_words - rule.min_words
            )
        ]
        in_fragmented_region = nearest_start <= runs.at + runs.length - rule.seed_words

        links, hashes = map(np.concatenate, zip(*compounds))
        kinds = np.repeat(range(len(compounds)), [len(kind[0]) for kind in compounds])
        order = np.argsort(links, kind="stable")
        packed_seeds = pack_seeds(
            first_doc,
            hashes[order],
            row[links[order]],
            (location[links] | kinds)[order],
            buckets,
        )
        clusters = *_cluster_matches(
            first_doc, runs.take(is_significant), True
        ), *_cluster_matches(
            first_doc, runs.take(in_fragmented_region & ~is_significant), False
        )
        yield from (
            _pad_to_schema(output_batch, schema)
            for output_batch in (*packed_seeds, *clusters)
        )


def compound_clusters(batch: pa.RecordBatch, rule: PassageConfig) -> Batches:
    """Yield ``CLUSTER_SCHEMA`` rows for complete slices of compound seed links, using each compound's first seed."""
    for first_doc, row, location, source, source_location in unpack_links(batch):
        start = location >> KIND_BITS
        source_start = source_location >> KIND_BITS
        yield from _cluster_matches(
            first_doc,
            _merge_links_into_runs(
                row << 32 | start, source, source_start - start, rule.seed_words
            ),
            False,
        )
