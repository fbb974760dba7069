"""Colinear chaining of matches between two texts, and word-level alignment of the resulting chains.

See Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison" (2005), Ukkonen, "Algorithms for
approximate string matching" (1985), and Myers, "A fast bit-vector algorithm for approximate string matching" (1999).
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

GAP_COST = 0.125
EDIT_COST = 3

# At the lower edit cost, an extension continues while a third of its words match. _VAIN_EDITS sets the X-drop
# threshold: the number of edits without a score improvement after which an extension stops.
_GENEROUS_EDIT_COST, _VAIN_EDITS = 1.5, 4
_STRIDE, _BLOCK_WORDS = 128, 4096


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Aligned half-open word ranges in a text and its source, with similarity ``1 - edits / longer range length``."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float

    def moved(self, offset: int, source_offset: int) -> "Passage":
        """Return this passage shifted by the given word offsets."""
        start, end, source_start, source_end, similarity = self
        return Passage(
            start + offset,
            end + offset,
            source_start + source_offset,
            source_end + source_offset,
            similarity,
        )


class MaxFenwickTree:
    """Fenwick tree with point updates and prefix-maximum queries, both in logarithmic time."""

    def __init__(self, size: int, min_value: tuple):
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Raise the entry at the zero-based ``index`` to at least ``value``."""
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], value)
            node += node & -node

    def best(self, prefix_length: int) -> tuple:
        """Return the maximum of the first ``prefix_length`` entries."""
        value = self._tree[0]
        while prefix_length:
            value = max(value, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return value


def drop_redundant_matches(matches: Sequence[Match]) -> list[Match]:
    """Return the smallest subset of matches that covers the same words of the text.

    Periodic text matches its source at every shift, and aligning each of those would only remove the same words again.
    """
    cover = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.length, match.source_start)
    ):
        if not cover or match.end > cover[-1].end:
            if len(cover) > 1 and match.start <= cover[-2].end:
                cover.pop()
            cover.append(match)
    return cover


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    A chain's matches are in order in both texts. Its score is their total length minus ``GAP_COST`` per word skipped
    in either text. A sweep line over the text inserts each completed match into a Fenwick tree keyed by source end.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    events = [(match.start, True, idx) for idx, match in enumerate(matches)]
    events += [(match.end, False, idx) for idx, match in enumerate(matches)]
    for _, is_start, idx in sorted(events):
        match = matches[idx]
        if is_start:
            adjusted_score, prev_idx = tree.best(
                bisect_right(source_ends, match.source_start)
            )
            gain = adjusted_score - GAP_COST * (match.start + match.source_start)
            scores[idx], predecessors[idx] = (
                (match.length + gain, prev_idx) if gain > 0 else (match.length, -1)
            )
        else:
            adjusted_score = scores[idx] + GAP_COST * (match.end + match.source_end)
            tree.offer(
                bisect_left(source_ends, match.source_end), (adjusted_score, idx)
            )
    return scores, predecessors


def build_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the matches into chains, best first. A chain spans any gap whose penalty its matches outweigh."""
    scores, predecessors = score_chains(matches)
    visited = [False] * len(matches)
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx]):
        chain = []
        while idx >= 0 and not visited[idx]:
            chain.append(matches[idx])
            visited[idx], idx = True, predecessors[idx]
        if chain:
            yield chain[::-1]


def _wavefronts(left: Sequence, right: Sequence) -> Iterator[dict[int, int]]:
    """For 0, 1, 2, ... edits, yield the furthest ``left`` offset on each diagonal (right offset minus left offset)."""
    front = {0: 0}
    while True:
        for diag, offset in front.items():
            while (
                offset < len(left)
                and offset + diag < len(right)
                and left[offset] == right[offset + diag]
            ):
                offset += 1
            front[diag] = offset
        yield front
        diags = range(
            max(min(front) - 1, -len(left)), min(max(front) + 1, len(right)) + 1
        )
        offsets = (
            max(
                front.get(diag, -2) + 1,
                front.get(diag + 1, -2) + 1,
                front.get(diag - 1, -1),
            )
            for diag in diags
        )
        front = {
            diag: min(offset, len(left), len(right) - diag)
            for diag, offset in zip(diags, offsets)
        }


def edit_distance_columns(left: Sequence, right: Sequence) -> Iterator[tuple[int, int]]:
    """For each item of ``right``, yield bit vectors over ``left`` of the +1 and -1 vertical edit distance deltas."""
    match_masks = defaultdict(int)
    for pos, item in enumerate(left):
        match_masks[item] |= 1 << pos
    vert_pos = full_mask = (1 << len(left)) - 1
    vert_neg = 0
    for item in right:
        match_mask = match_masks.get(item, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield vert_pos, vert_neg


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Return the Levenshtein distance between two sequences.

    If both are longer than ``_BLOCK_WORDS``, they are split in half and compared recursively. This keeps the runtime
    linear, and the result is then an upper bound.
    """
    if left == right or not right:
        return len(left) - len(right)
    if min(len(left), len(right)) > _BLOCK_WORDS:
        left_mid = len(left) // 2
        right_mid = len(right) // 2
        return edit_distance(left[:left_mid], right[:right_mid]) + edit_distance(
            left[left_mid:], right[right_mid:]
        )
    left, right = sorted((left, right), key=len)
    ((vert_pos, vert_neg),) = deque(edit_distance_columns(left, right), 1)
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _xdrop_extend(
    left: Sequence, right: Sequence, cost: float = EDIT_COST
) -> tuple[int, int, int]:
    """Return both lengths and the edit count of the best-scoring prefix alignment, with X-drop early termination."""
    if set(left[: _VAIN_EDITS + 2]).isdisjoint(right[: _VAIN_EDITS + 2]):
        return 0, 0, 0
    best_score = 0
    best = (0, 0, 0)
    min_length = min(len(left), len(right))
    for edits, front in enumerate(_wavefronts(left, right)):
        aligned, _, diag = max(
            (min(offset, offset + diag), -abs(diag), diag)
            for diag, offset in front.items()
        )
        if (score := aligned - cost * edits) >= best_score:
            best_score = score
            best = (front[diag], front[diag] + diag, edits)
        if (
            score < best_score - _VAIN_EDITS * (cost - 1)
            or min_length - cost * (edits + 1) < best_score
        ):
            return best


def _extend_alignment(
    extend: Callable,
    words: Sequence,
    source: Sequence,
    pos: int,
    source_pos: int,
    direction: int,
) -> list[int]:
    """Extend forwards or backwards, one window at a time, and return both total lengths and the edit count."""
    totals = [0, 0, 0]
    while True:
        cursors = (words, pos + direction * totals[0]), (
            source,
            source_pos + direction * totals[1],
        )
        if direction > 0:
            extension = extend(
                *(text[offset : offset + _STRIDE] for text, offset in cursors)
            )
        else:
            extension = extend(
                *(
                    text[max(offset - _STRIDE, 0) : offset][::-1]
                    for text, offset in cursors
                )
            )
        totals = [total + delta for total, delta in zip(totals, extension)]
        if max(extension[:2]) < _STRIDE // 2:
            return totals


def _common_prefix(left: Sequence, right: Sequence) -> tuple[int, int, int]:
    length = next(_wavefronts(left, right))[0]
    return length, length, 0


def align_chain(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    min_words: int,
    min_similarity: float,
) -> Iterator[Passage]:
    """Yield the passages of a chain that meet ``min_words`` and ``min_similarity``.

    The chain's matches are verified, its gaps aligned, and its ends extended while the score improves. If similarity is
    too low, the extension is retried with a higher edit cost, then with exact matches only. If that also fails, the
    chain is split at the gap with the most edits.
    """
    match_edits = [
        edit_distance(words[m.start : m.end], source[m.source_start : m.source_end])
        for m in chain
    ]
    gap_edits = [
        edit_distance(words[a.end : b.start], source[a.source_end : b.source_start])
        for a, b in pairwise(chain)
    ]
    stack = [(0, len(chain) - 1)]
    while stack:
        low, high = stack.pop()
        first = chain[low]
        last = chain[high]
        edits = sum(match_edits[low : high + 1]) + sum(gap_edits[low:high])
        for extend in (
            partial(_xdrop_extend, cost=_GENEROUS_EDIT_COST),
            _xdrop_extend,
            _common_prefix,
        ):
            bwd_len, source_bwd_len, bwd_edits = _extend_alignment(
                extend, words, source, first.start, first.source_start, -1
            )
            fwd_len, source_fwd_len, fwd_edits = _extend_alignment(
                extend, words, source, last.end, last.source_end, 1
            )
            start = first.start - bwd_len
            end = last.end + fwd_len
            source_start = first.source_start - source_bwd_len
            source_end = last.source_end + source_fwd_len
            max_length = max(end - start, source_end - source_start)
            similarity = (max_length - edits - bwd_edits - fwd_edits) / max_length
            if end - start < min_words:
                break
            if similarity >= min_similarity:
                yield Passage(start, end, source_start, source_end, similarity)
                break
        else:
            if low < high:
                split_idx = max(
                    range(low, high),
                    key=lambda gap: (gap_edits[gap], -abs(2 * gap - low - high)),
                )
                stack += [(low, split_idx), (split_idx + 1, high)]
