"""Chain and align each of a document's match clusters against an excerpt of its source."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaybook.llm import anchored, chaining
from quaybook.llm.batches import (
    Batches,
    lengths_to_offsets,
    flatten_strings,
    concat_ranges,
    find_run_starts,
)
from quaybook.llm.chaining import Match, Passage

if TYPE_CHECKING:
    from quaybook.llm.passages import PassageConfig

PASSAGE_TYPE = pa.struct(
    dict.fromkeys(Passage._fields, pa.int32())
    | {"similarity": pa.float64(), "source_id": pa.int64()}
)

_SKIP_STRIDE = 16
_MAX_PAIR_BITS = 26


class _WordMask:
    """A boolean mask over the words of a text."""

    def __init__(self, words: int):
        self._marks = bytearray(words)

    def add(self, start: int, end: int) -> None:
        self._marks[start:end] = b"\1" * (end - start)

    def cover(self, start: int, end: int, margin: int = 0) -> bool:
        """Return whether the range, padded by ``margin`` words on each side, is fully masked."""
        return self._marks.find(0, max(start - margin, 0), end + margin) < 0


class _PassageAligner:
    """Finds the passages of one text, skipping matches that lie well inside passages already found."""

    def __init__(self, words: Sequence[int], rule: PassageConfig):
        self._words = words
        self._rule = rule
        self._limits = (rule.min_words, rule.min_similarity)
        self._removed = _WordMask(len(words))
        self._exact = _WordMask(len(words))

    def _maximal(self, source: Sequence[int], matches: Sequence[Match]) -> list[Match]:
        """Extend matches over equal words whose seeds were assigned to other sources, and drop redundant matches."""
        words, extended = self._words, set()
        for start, source_start, length in sorted(
            matches, key=lambda match: (-match.length, match)
        ):
            end, shift = start + length, source_start - start
            if self._exact.cover(start, end, self._rule.min_words):
                continue
            min_start = max(0, -shift)
            max_end = min(len(words), len(source) - shift)
            for step in _SKIP_STRIDE, 1:
                while (pos := start - step) >= min_start and words[pos:start] == source[
                    pos + shift : start + shift
                ]:
                    start = pos
                while (pos := end + step) <= max_end and words[end:pos] == source[
                    end + shift : pos + shift
                ]:
                    end = pos
            if end - start >= self._rule.min_words:
                self._exact.add(start, end)
            extended.add(Match(start, start + shift, end - start))
        short = {match for match in extended if match.length < self._rule.min_words}
        return [
            match
            for group in (extended - short, short)
            for match in chaining.drop_redundant_matches([*group])
        ]

    def _around(
        self, source: Sequence[int], match: Match
    ) -> tuple[Sequence[int], Sequence[int], Match]:
        radius = self._rule.first_reach
        start = min(match.start, radius)
        source_start = min(match.source_start, radius)
        words = self._words[match.start - start : match.end + radius]
        excerpt = source[match.source_start - source_start : match.source_end + radius]
        return words, excerpt, Match(start, source_start, match.length)

    def _of_chain(
        self, source: Sequence[int], chain: Sequence[Match]
    ) -> Iterator[Passage]:
        """Yield a chain's passages, falling back to an anchored search of all endpoints near any uncovered match."""
        if len(chain) == 1 and chain[0].length < self._rule.min_words:
            if not anchored.has_min_word_overlap(
                *self._around(source, chain[0]), *self._limits
            ):
                return
        yield from chaining.align_chain(self._words, source, chain, *self._limits)
        seen_buckets = set()
        for match in sorted(chain, key=lambda match: -match.length):
            bucket = 2 * match.start // self._rule.min_words
            if bucket in seen_buckets or self._removed.cover(match.start, match.end):
                continue
            seen_buckets.add(bucket)
            *_, seed = context = self._around(source, match)
            if anchored.has_min_word_overlap(*context, *self._limits):
                if passage := anchored.find_anchored_passage(*context, *self._limits):
                    yield passage.moved(
                        match.start - seed.start, match.source_start - seed.source_start
                    )

    def passages(
        self, excerpt: bytes, excerpt_start: int, packed_matches: bytes
    ) -> list[Passage]:
        """Return the passages seeded by ``packed_matches``, given the source's words from ``excerpt_start`` onwards."""
        source = np.frombuffer(excerpt, "<u4").tolist()
        passages = []
        matches = map(
            Match._make,
            (
                np.frombuffer(packed_matches, "<i4").reshape(-1, 3)
                - (0, excerpt_start, 0)
            ).tolist(),
        )
        for chain in chaining.build_chains(self._maximal(source, [*matches])):
            if not self.settled(chain[0].start, chain[-1].end):
                for passage in self._of_chain(source, chain):
                    self._removed.add(passage.start, passage.end)
                    passages.append(passage.moved(0, excerpt_start))
        return passages

    def settled(self, start: int, end: int) -> bool:
        """Return whether the range, padded by ``min_words`` on each side, is already marked as removed."""
        return self._removed.cover(start, end, self._rule.min_words)


def _align_document(
    words: bytes, clusters: list[dict], rule: PassageConfig
) -> tuple[list[tuple], list[dict]]:
    """Return a document's passages and the clusters that need a longer source excerpt.

    Clusters are aligned widest first, with ties broken by earliest source.
    """
    aligner = _PassageAligner(np.frombuffer(words, "<u4").tolist(), rule)
    passages = []
    truncated_ends = []
    for cluster in sorted(
        clusters, key=lambda c: (c["start"] - c["end"], c["source"], c["matches"])
    ):
        if aligner.settled(cluster["start"], cluster["end"]):
            continue
        aligned = aligner.passages(
            cluster["excerpt"], cluster["origin"], cluster["matches"]
        )
        passages += [(*passage, cluster["source_id"]) for passage in aligned]
        low, high, margin = (
            cluster["origin"],
            cluster["high"] + cluster["reach"],
            rule.min_words // 5,
        )
        ends = [
            passage.start
            for passage in aligned
            if 0 < low >= passage.source_start - margin
        ]
        ends += [
            passage.end
            for passage in aligned
            if cluster["source_words"] > high <= passage.source_end + margin
        ]
        truncated_ends.append((cluster, ends))
    return passages, [
        cluster
        for cluster, ends in truncated_ends
        if not all(aligner.settled(end, end) for end in ends)
    ]


def _hash_bigrams(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Hash the word bigrams in each text range, salted by range index, and return the hashes and per-range offsets."""
    data, offsets = flatten_strings(texts)
    words, offsets = data.view("<u4"), offsets // 4
    starts, ends = (
        np.clip(offsets[rows] + bound, offsets[rows], offsets[rows + 1])
        for bound in (starts, ends)
    )
    positions = concat_ranges(starts, ends - starts - 1)
    salts = np.repeat(np.arange(len(rows), dtype=np.uint32), ends - starts - 1)
    return (words[positions] + salts) * np.uint32(0x9E3779B1) + words[
        positions + 1
    ], lengths_to_offsets(ends - starts - 1)


def _prefilter_clusters(
    texts: pa.Array, rows: np.ndarray, clusters: pa.StructArray, rule: PassageConfig
) -> np.ndarray:
    """Return a mask of the clusters that share enough bigrams with their excerpt to contain a passage.

    Each edit breaks at most two bigrams, and all other bigrams of a passage must occur in the excerpt.
    """
    start, end, radius, source_lengths = (
        clusters.field(name).to_numpy()
        for name in ("start", "end", "reach", "source_words")
    )
    text_hashes, offsets = _hash_bigrams(texts, rows, start - radius, end + radius)
    excerpt_hashes, _ = _hash_bigrams(
        clusters.field("excerpt"),
        np.arange(len(rows)),
        np.zeros_like(source_lengths),
        source_lengths,
    )
    bitmap = np.zeros(
        1 << min(len(excerpt_hashes).bit_length() + 6, _MAX_PAIR_BITS), bool
    )
    bitmap[excerpt_hashes & len(bitmap) - 1] = True
    shared_counts = np.diff(
        lengths_to_offsets(bitmap[text_hashes & len(bitmap) - 1])[offsets]
    )
    return (
        shared_counts
        >= (2 * rule.min_similarity - 1) * rule.min_words
        - 1
        - anchored.ROUNDING_TOLERANCE
    )


def align_clusters(
    batch: pa.RecordBatch, rule: PassageConfig, cluster: pa.DataType
) -> Batches:
    """Align the ``clusters`` of a batch of hashed texts, yielding their ``passages`` and ``unfinished`` clusters."""
    clusters, rows = (
        batch["clusters"].flatten(),
        pc.list_parent_indices(batch["clusters"]).to_numpy(),
    )
    if not len(
        candidate_indices := np.flatnonzero(
            _prefilter_clusters(batch["text"], rows, clusters, rule)
        )
    ):
        return
    clusters, rows = clusters.take(candidate_indices), rows[candidate_indices]
    run_starts = find_run_starts(rows)
    clusters_by_doc = (
        clusters[low:high].to_pylist()
        for low, high in pairwise([*run_starts, len(rows)])
    )
    texts = batch["text"].take(rows[run_starts]).to_pylist()
    passages, unfinished = zip(
        *(_align_document(*document, rule) for document in zip(texts, clusters_by_doc))
    )
    result = batch.select(["doc", "tag", "number", "n_words"]).take(rows[run_starts])
    result = result.append_column(
        "passages", pa.array(passages, pa.list_(PASSAGE_TYPE))
    )
    yield result.append_column("unfinished", pa.array(unfinished, pa.list_(cluster)))
