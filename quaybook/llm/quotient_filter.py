"""A counting quotient filter: a compact multiset of fingerprints that supports lossless merging.

See Pandey, Bender, Johnson and Patro, "A general-purpose counting filter: making every bit count" (2017).
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quaybook.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of ``bits``-bit fingerprints. The high bits (quotient) select a home slot; only the remainder is stored.

    A quotient's remainders form a sorted run that starts at its home slot or immediately after the previous run.
    ``occupied`` marks the quotients that have a run, and ``run_end`` marks the last slot of each run. A remainder that
    occurs more than once is followed by the digits of ``count - 1``, in slots flagged by ``counter``.
    """

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    counter: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a filter sized to fit a non-empty array of sorted, distinct fingerprints and their counts."""
        extra_counts = counts.astype(np.uint64) - np.uint64(1)
        quotient_bits = min(
            int(len(fingerprints) + np.count_nonzero(extra_counts)).bit_length(),
            bits - 1,
        )
        remainder_bits = np.uint64(bits - quotient_bits)
        mask = (np.uint64(1) << remainder_bits) - np.uint64(1)
        shifted_counts = [
            extra_counts >> np.uint64(shift)
            for shift in range(
                0, int(extra_counts.max()).bit_length(), int(remainder_bits)
            )
        ]
        entry_sizes = sum(
            (shifted > 0 for shifted in shifted_counts),
            np.ones(len(extra_counts), np.int64),
        )
        home_slots = (fingerprints >> remainder_bits).astype(np.int64)
        packed_offsets = lengths_to_offsets(entry_sizes)[:-1]
        positions = np.maximum.accumulate(home_slots - packed_offsets) + packed_offsets

        slots = np.zeros(positions[-1] + entry_sizes[-1], np.uint64)
        occupied, run_end, counter = np.zeros((3, len(slots)), bool)
        slots[positions] = fingerprints & mask
        for digit_offset, shifted in enumerate(shifted_counts, 1):
            slots[positions[shifted > 0] + digit_offset] = shifted[shifted > 0] & mask
            counter[positions[shifted > 0] + digit_offset] = True
        occupied[home_slots] = True
        run_end[(positions + entry_sizes - 1)[find_run_starts(home_slots) - 1]] = True
        return cls(bits, int(remainder_bits), slots, occupied, run_end, counter)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct fingerprints and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(home_slots, np.concatenate([[0], ends[:-1]]))
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots]
        is_digit = self.counter[used_slots]
        remainder_bits = np.uint64(self.remainder_bits)
        entry_starts = np.flatnonzero(~is_digit)
        digit_index = np.maximum(
            np.arange(len(used_slots)) - entry_starts[np.cumsum(~is_digit) - 1] - 1, 0
        ).astype(np.uint64)
        counts = np.add.reduceat(
            np.where(is_digit, values << digit_index * remainder_bits, np.uint64(1)),
            entry_starts,
        )
        quotients = np.repeat(home_slots, ends - starts)[entry_starts].astype(np.uint64)
        return quotients << remainder_bits | values[entry_starts], counts

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing the counts of each fingerprint. The filters may differ in size."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # Each filter yields a sorted run, so a stable sort only has to merge the runs.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_starts(fingerprints[order])
        return cls.build(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            filters[0].bits,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter, storing each slot as a remainder padded to whole bytes plus three flag bits."""
        slots = (
            self.slots.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (self.remainder_bits + 7) // 8]
        )
        flags = np.packbits([self.occupied, self.run_end, self.counter])
        return (
            struct.pack(_HEADER_FORMAT, self.bits, self.remainder_bits, len(slots))
            + slots.tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialize a filter produced by :meth:`to_bytes`."""
        bits, remainder_bits, num_slots = struct.unpack_from(_HEADER_FORMAT, data)
        payload = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slot_bytes = (remainder_bits + 7) // 8
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, :slot_bytes] = payload[: num_slots * slot_bytes].reshape(
            num_slots, slot_bytes
        )
        flags = (
            np.unpackbits(payload[num_slots * slot_bytes :], count=3 * num_slots)
            .reshape(3, num_slots)
            .astype(bool)
        )
        return cls(bits, remainder_bits, slots.view("<u8").ravel(), *flags)
