"""A counting quotient filter (Pandey et al., 2017) with bulk construction and merging.

A fingerprint's high bits (the quotient) determine its home slot; only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the first free slot at or after
the home slot. Quotients are recovered from two bitmaps: the n-th set bit of `occupieds` maps to the
run ending at the n-th set bit of `run_ends`. Counts are stored in an array parallel to remainders.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

MAX_LOAD_FACTOR = 0.95

FILTER_SCHEMA = "remainder_bits long, occupieds binary, run_ends binary, remainders binary, counts binary"


def _pack_bitmap(positions: np.ndarray) -> bytes:
    bits = np.zeros(positions[-1] + 1, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


class CountingQuotientFilter(NamedTuple):
    """Exact counts for one or more fingerprints. The fields match `FILTER_SCHEMA`."""

    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> Self:
        """Build a minimally sized filter from distinct, ascending fingerprints below `2**bits`."""
        quotient_bits = min(bits, int(len(fingerprints) / MAX_LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        ordinals = np.arange(len(fingerprints))
        slots = ordinals + np.maximum.accumulate(quotients - ordinals)
        is_run_end = np.append(quotients[1:] != quotients[:-1], True)

        remainders, counters = np.zeros((2, slots[-1] + 1), "<i8")
        remainders[slots] = fingerprints - (quotients << remainder_bits)
        counters[slots] = counts
        return cls(
            remainder_bits,
            _pack_bitmap(quotients),
            _pack_bitmap(slots[is_run_end]),
            remainders.tobytes(),
            counters.tobytes(),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints and their counts in slot order (ascending by fingerprint)."""
        counters = np.frombuffer(self.counts, "<i8")
        slots = np.flatnonzero(counters)
        quotients = _set_bit_positions(self.occupieds)[
            np.searchsorted(_set_bit_positions(self.run_ends), slots)
        ]
        remainders = np.frombuffer(self.remainders, "<i8")[slots]
        return quotients << self.remainder_bits | remainders, counters[slots]

    @classmethod
    def merged(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters, summing their counts. Resizing moves bits from remainder to quotient."""
        entry_arrays = zip(*(cqf.entries() for cqf in filters), strict=True)
        fingerprints, counts = map(np.concatenate, entry_arrays)
        # The stable sort detects the presorted runs and only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(
            np.append(True, fingerprints[1:] != fingerprints[:-1])
        )
        return cls.from_sorted(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts), bits
        )
