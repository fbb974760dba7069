"""Compile a byte-level BPE tokenizer into a deterministic finite-state transducer that counts tokens.

The transducer composes three state machines. The first matches special tokens, the second pre-tokenizes text into
pieces according to the tokenizer's split pattern, and the third merges each piece's bytes into tokens. Each buffers
only the input whose interpretation later characters can still change. That buffer is bounded by the vocabulary, so the
number of states is finite. Each transition outputs the number of tokens it finalizes. See Berglund and van der Merwe,
"Formalizing BPE tokenization" (2023).

Any corpus visits only a small fraction of the states, so transitions are compiled lazily on first use.
"""

import json
from collections.abc import Sequence
from itertools import pairwise, repeat
from os.path import commonprefix

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

START = 0
END = 0x110000
"""End-of-text symbol that follows the last code point. It flushes any state and transitions to ``START``."""

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_PREFIXES = {
    word[:length] for word in CONTRACTIONS for length in range(1, len(word))
}
_LETTER, _NUMBER, _OTHER, _SPACE = "a1! "
_PIECE_BOUNDARY = ""

_SYMBOL_BITS = 21
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 upward to non-printable bytes. Printable bytes represent themselves."""
    printable = {ord(char) for char in ByteLevel.alphabet() if ord(char) < 256}
    return {
        256 + index: byte
        for index, byte in enumerate(sorted(set(range(256)) - printable))
    }


class _PreTokenizer:
    """Splits text into contractions, whitespace runs, and runs of one character class after an optional space."""

    def __init__(self) -> None:
        self._kinds: dict[str, str] = {}

    def _kind(self, char: str) -> str:
        """Classify a character using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
        if char not in self._kinds:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matching_kinds = (
                kind
                for kind in (_LETTER, _NUMBER, _OTHER)
                if len(split(kind + char)) == 1
            )
            self._kinds[char] = next(matching_kinds, _SPACE)
        return self._kinds[char]

    def step(
        self, piece_kind: str, buffer: str, char: str, output: list[str]
    ) -> tuple[str, str]:
        """Consume a character or a ``_PIECE_BOUNDARY``, and return the updated ``piece_kind`` and ``buffer``.

        ``piece_kind`` is the character class of the current piece, and ``buffer`` is input that is still ambiguous.
        """
        kind = self._kind(char) if char else None
        if buffer in _CONTRACTION_PREFIXES:
            if buffer + char in CONTRACTIONS:
                output += buffer + char, _PIECE_BOUNDARY
                return "", ""
            if char and buffer + char in _CONTRACTION_PREFIXES:
                return "", buffer + char
            output += ("'", _PIECE_BOUNDARY, buffer[1]) if buffer[1:] else "'"
            piece_kind = _LETTER if buffer[1:] else _OTHER
        elif buffer:
            if kind == _SPACE:
                output.append(buffer)
                return "", char
            output += (_PIECE_BOUNDARY, buffer) if char else buffer
            piece_kind = kind if char and buffer == " " else ""
        if kind != piece_kind:
            output.append(_PIECE_BOUNDARY)
            if not char or char == "'" or kind == _SPACE:
                return "", char
        output.append(char)
        return kind, ""


class _BpeMerger:
    """Applies BPE merges to the bytes of a piece, and determines which tokens later bytes can no longer change."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._growing = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self.known: dict[bytes, bytes] = {}

    def token_lengths(self, data: bytes) -> bytes:
        """Return the length of each token in ``data``, treating it as a complete piece."""
        if (lengths := self.known.get(data)) is None:
            parts = [data[i : i + 1] for i in range(len(data))]
            no_merge_rank = len(self._ranks)
            while len(parts) > 1:
                ranks = [*map(self._ranks.get, pairwise(parts), repeat(no_merge_rank))]
                if (best_rank := min(ranks)) == no_merge_rank:
                    break
                i = ranks.index(best_rank)
                parts[i] += parts.pop(i + 1)
            lengths = self.known[data] = bytes(map(len, parts))
        return lengths

    def settle(self, data: bytes) -> tuple[int, bytes]:
        """Return the number of leading tokens of an incomplete piece that are final, and the remaining bytes.

        For any continuation, a token starts either at the end of ``data`` or at a suffix that is a proper prefix of a
        token. The bytes before a token boundary merge as they would in isolation, so the leading tokens common to all
        these cases are final.
        """
        boundaries = [pos for pos in range(len(data)) if data[pos:] in self._growing]
        if boundaries and not boundaries[0]:
            return 0, data
        final_lengths = commonprefix(
            [self.token_lengths(data[:pos]) for pos in (*boundaries, len(data))]
        )
        return len(final_lengths), data[sum(final_lengths) :]


class TokenTransducer:
    """Token-counting transducer for a ``tokenizers`` JSON file. States are integer ids, and symbols are code points."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        options += [
            model.get("ignore_merges"),
            tokenizer["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
        ]
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        pipeline = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        if (
            pipeline != ("BPE", "ByteLevel", True)
            or any(options)
            or max(map(len, model["vocab"])) > 255
        ):
            raise ValueError(
                "only a plain byte-level BPE tokenizer with the standard split pattern can be compiled"
            )
        alphabet = _byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merger = _BpeMerger(
            [
                tuple(part.translate(alphabet).encode("latin-1") for part in pair)
                for pair in pairs
            ]
        )
        self._splitter = _PreTokenizer()
        self._specials = {token["content"] for token in added_tokens}
        self._open_specials = {
            special[:length]
            for special in self._specials
            for length in range(1, len(special))
        }
        if any(
            inner in outer
            for outer in self._specials
            for inner in self._specials - {outer}
        ):
            raise ValueError("special strings must not contain each other")
        self._states = [("", "", "", b"")]
        self.restart(START)

    def __len__(self) -> int:
        """Return the number of compiled transitions."""
        return self._size

    def restart(self, state: int) -> int:
        """Clear all cached transitions to free memory. Return the new id of ``state``."""
        start = self._states[START]
        current = self._states[state]
        self._states, self._numbers, self._size = [start], {start: START}, 0
        self._merger.known = {}
        self._keys, self._entries = np.full(16, _EMPTY_SLOT), np.zeros(16, np.int64)
        return self._number(current)

    def _number(self, state: tuple) -> int:
        if (state_id := self._numbers.setdefault(state, len(self._states))) == len(
            self._states
        ):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        """Compute the table entry for a (state, symbol) key: next state in the high 32 bits, token count in the low."""
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        special_prefix, piece_kind, buffer, pending = self._states[state]
        chars, output, count = [], [], 0
        if symbol == END:
            chars = [*special_prefix, _PIECE_BOUNDARY]
            special_prefix = ""
        else:
            special_prefix += chr(symbol)
        while special_prefix and special_prefix not in self._open_specials:
            if special_prefix in self._specials:
                chars = [*chars, _PIECE_BOUNDARY]
                special_prefix = ""
                count = 1
            else:
                chars = [*chars, special_prefix[0]]
                special_prefix = special_prefix[1:]
        for char in chars:
            piece_kind, buffer = self._splitter.step(piece_kind, buffer, char, output)
        for text in output:
            if text == _PIECE_BOUNDARY:
                count = count + len(self._merger.token_lengths(pending))
                pending = b""
            else:
                pending += text.encode()
        num_finalized, pending = self._merger.settle(pending)
        return (
            self._number((special_prefix, piece_kind, buffer, pending)) << 32
            | count + num_finalized
        )

    def _claim(self, keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Find or insert keys in the open-addressing hash table. Return each key's slot and the newly filled slots."""
        size, new_slots = len(self._keys), set()
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(65 - size.bit_length())
        ).view(np.int64)
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            probe_slots = slots[unresolved]
            probe_keys = keys[unresolved]
            if (is_empty := self._keys[probe_slots] == _EMPTY_SLOT).any():
                self._keys[probe_slots[is_empty]] = probe_keys[is_empty]
                new_slots.update(probe_slots[is_empty].tolist())
            unresolved = unresolved[self._keys[probe_slots] != probe_keys]
            slots[unresolved] = (slots[unresolved] + 1) % size
        return slots, list(new_slots)

    def _grow(self, size: int) -> None:
        occupied = self._keys != _EMPTY_SLOT
        keys = self._keys[occupied]
        entries = self._entries[occupied]
        self._keys, self._entries = np.full(size, _EMPTY_SLOT), np.zeros(size, np.int64)
        self._entries[self._claim(keys)[0]] = entries

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition per (state, symbol) pair. Return the next states and the emitted token counts."""
        if (min_capacity := 3 * (self._size + len(states))) > len(self._keys):
            self._grow(1 << min_capacity.bit_length())
        slots, new_slots = self._claim(states << _SYMBOL_BITS | symbols)
        if new_slots:
            try:
                self._entries[new_slots] = [
                    *map(self._compile, self._keys[new_slots].tolist())
                ]
            except BaseException:
                # Later tasks reuse this table, so reset it rather than leave keys without compiled entries.
                self.restart(START)
                raise
            self._size += len(new_slots)
        entries = self._entries[slots]
        return entries >> 32, entries & 0xFFFFFFFF
