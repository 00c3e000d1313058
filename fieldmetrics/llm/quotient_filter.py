"""Lossless counting quotient filters.

Based on Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter" (SIGMOD 2017). Keys are
permuted instead of hashed, and every bit is preserved: the leading bits (the *quotient*) are implied by the
storage position, and the rest are stored as the *remainder*. Counts are thus exact and keys can be enumerated.

Keys are the rows of a ``uint64`` matrix. The first column holds the leading bits; keys wider than 64 bits
continue in additional columns.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fieldmetrics.llm.tasks import sizes_to_offsets

# The odd multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Slot counters saturate at this value; the full counts are then stored in an overflow section.
_MAX_COUNTER = 255
# Header fields: stripe, key bits after the stripe, quotient bits, column count, slot count.
_HEADER = struct.Struct("<QBBBQ")


@dataclass(frozen=True)
class KeyLayout:
    """Bit packing and invertible permutation for keys made of ``length`` ids of ``id_bits`` bits each."""

    length: int
    id_bits: int

    @property
    def lead_bits(self) -> int:
        """Number of bits used in a key's first column."""
        return min(self.length, self._ids_per_column) * self.id_bits

    def permuted(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Pack id tuples, given as one array per position, and permute them into uniformly distributed keys."""
        keys = np.zeros(
            (len(ids[0]), -(-self.length // self._ids_per_column)), np.uint64
        )
        for (column, shift), position_ids in zip(self._places(), ids):
            keys[:, column] |= position_ids.astype(np.uint64) << shift
        lead = keys[:, 0] ^ self._digest_of_rest(keys)
        for multiplier in _MULTIPLIERS:
            lead = self._folded(lead) * np.uint64(multiplier) & self._mask
        keys[:, 0] = lead
        return keys

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Invert :meth:`permuted`, returning one row of ids per key."""
        lead = keys[:, 0]
        for multiplier in reversed(_MULTIPLIERS):
            lead = self._folded(
                lead * np.uint64(pow(multiplier, -1, 1 << 64)) & self._mask
            )
        columns = [lead ^ self._digest_of_rest(keys), *keys.T[1:]]
        id_mask = np.uint64((1 << self.id_bits) - 1)
        return np.stack(
            [columns[column] >> shift & id_mask for column, shift in self._places()],
            axis=1,
        )

    @property
    def _ids_per_column(self) -> int:
        return 64 // self.id_bits

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.lead_bits) - 1)

    def _places(self) -> list[tuple[int, int]]:
        locations = (
            divmod(position, self._ids_per_column) for position in range(self.length)
        )
        return [(column, index * self.id_bits) for column, index in locations]

    def _folded(self, lead: np.ndarray) -> np.ndarray:
        """XOR the upper half of the bits into the lower half. This operation is its own inverse."""
        return lead ^ lead >> (self.lead_bits + 1) // 2

    def _digest_of_rest(self, keys: np.ndarray) -> np.ndarray | np.uint64:
        """Hash the trailing columns to mix into the first. They are unchanged, so the mixing is reversible."""
        digest = np.uint64(0)
        for column in keys.T[1:]:
            digest = (digest ^ column) * np.uint64(_MULTIPLIERS[0])
            digest ^= digest >> 32
        return digest & self._mask


@dataclass(frozen=True)
class CountingFilter:
    """Exact counts of keys whose first column is the prefix ``stripe`` followed by ``key_bits`` bits.

    Slots are sorted by key, so those sharing a quotient form a run. ``occupied`` has one bit per quotient
    and ``run_ends`` one per slot: the n-th occupied quotient maps to the n-th run. Filters are built in
    bulk and don't support inserts, so they need no empty slots.
    """

    stripe: int
    key_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(cls, keys: np.ndarray, key_bits: int) -> "CountingFilter":
        """Build a filter by counting keys, which need not be sorted."""
        sorted_keys = (
            np.sort(keys, axis=0)
            if keys.shape[1] == 1
            else keys[np.lexsort(keys.T[::-1])]
        )
        starts = _first_occurrence_indices(sorted_keys)
        return cls._of_sorted(
            0, key_bits, sorted_keys[starts], np.diff(starts, append=len(keys))
        )

    @classmethod
    def merge(
        cls, filters: Sequence["CountingFilter"], min_count: int = 1
    ) -> "CountingFilter":
        """Sum counts across filters with equal ``key_bits``, keeping keys with a total of at least ``min_count``."""
        keys = np.concatenate([cqf.keys() for cqf in filters])
        # Each filter is already sorted, so a stable sort only has to merge the runs.
        order = np.lexsort(keys.T[::-1])
        starts = _first_occurrence_indices(keys[order])
        cumulative_counts = sizes_to_offsets(
            np.concatenate([cqf.counts for cqf in filters])[order]
        )
        counts = np.diff(cumulative_counts[starts], append=cumulative_counts[-1])
        is_frequent = counts >= min_count
        extra_bits = max(
            (cqf.stripe ^ filters[0].stripe).bit_length() for cqf in filters
        )
        stripe = filters[0].stripe >> extra_bits
        key_bits = filters[0].key_bits + extra_bits
        return cls._of_sorted(
            stripe, key_bits, keys[order[starts[is_frequent]]], counts[is_frequent]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingFilter":
        """Deserialize a filter written by :meth:`to_bytes`."""
        stripe, key_bits, quotient_bits, n_columns, n_slots = _HEADER.unpack_from(data)
        lead_width = _bits_to_bytes(key_bits - quotient_bits)
        sizes = [
            _bits_to_bytes(1 << quotient_bits),
            _bits_to_bytes(n_slots),
            n_slots * lead_width,
            n_slots * 8 * (n_columns - 1),
        ]
        occupied, run_ends, lead, trailing, counters, overflow = np.split(
            np.frombuffer(data, np.uint8, offset=_HEADER.size),
            np.cumsum([*sizes, n_slots]),
        )
        remainders = np.zeros((n_slots, 8 * n_columns), np.uint8)
        remainders[:, :lead_width] = lead.reshape(n_slots, lead_width)
        remainders[:, 8:] = trailing.reshape(n_slots, 8 * (n_columns - 1))
        counts = counters.astype(np.int64)
        counts[counters == _MAX_COUNTER] = overflow.view("<i8")
        bitmaps = np.unpackbits(occupied, count=1 << quotient_bits), np.unpackbits(
            run_ends, count=n_slots
        )
        return cls(
            stripe,
            key_bits,
            bitmaps[0].view(bool),
            bitmaps[1].view(bool),
            remainders.view("<u8"),
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter. Each key takes its remainder bytes, a count byte and 2-3 bits of metadata."""
        n_slots, n_columns = self.remainders.shape
        remainders = np.ascontiguousarray(self.remainders, "<u8").view(np.uint8)
        sections = (
            np.packbits(self.occupied),
            np.packbits(self.run_ends),
            remainders[:, : _bits_to_bytes(self._remainder_bits)],
            remainders[:, 8:],
            np.minimum(self.counts, _MAX_COUNTER).astype(np.uint8),
            self.counts[self.counts >= _MAX_COUNTER].astype("<i8"),
        )
        quotient_bits = self.key_bits - self._remainder_bits
        header = _HEADER.pack(
            self.stripe, self.key_bits, quotient_bits, n_columns, n_slots
        )
        return header + b"".join(section.tobytes() for section in sections)

    def keys(self) -> np.ndarray:
        """Return all keys in ascending order, aligned with ``counts``."""
        quotients = np.repeat(
            np.arange(len(self.occupied), dtype=np.uint64), np.diff(self._run_bounds)
        )
        keys = self.remainders.copy()
        keys[:, 0] |= (
            np.uint64(self.stripe << self.key_bits) | quotients << self._remainder_bits
        )
        return keys

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, probing only the run for its quotient."""
        quotients = (
            keys[:, 0] ^ np.uint64(self.stripe << self.key_bits)
        ) >> self._remainder_bits
        pending = np.flatnonzero(quotients < len(self.occupied))
        pending = pending[self.occupied[quotients[pending]]]
        slots = self._run_bounds[quotients[pending]]
        targets = keys[pending]
        targets[:, 0] &= np.uint64((1 << self._remainder_bits) - 1)
        found = np.zeros(len(keys), bool)
        while len(pending):
            found[pending] = (self.remainders[slots] == targets).all(axis=1)
            unresolved = ~(found[pending] | self.run_ends[slots])
            pending = pending[unresolved]
            slots = slots[unresolved] + 1
            targets = targets[unresolved]
        return found

    def split(self, bits: int) -> Iterator["CountingFilter"]:
        """Partition the keys by their next ``bits`` bits, yielding one filter per non-empty sub-stripe."""
        keys = self.keys()
        key_bits = max(self.key_bits - bits, 0)
        stripes = keys[:, :1] >> key_bits
        starts = _first_occurrence_indices(stripes).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            yield self._of_sorted(
                int(stripes[start, 0]),
                key_bits,
                keys[start:end],
                self.counts[start:end],
            )

    @classmethod
    def _of_sorted(
        cls, stripe: int, key_bits: int, keys: np.ndarray, counts: np.ndarray
    ) -> "CountingFilter":
        quotient_bits = min(len(keys).bit_length(), key_bits)
        quotients = (
            keys[:, 0] ^ np.uint64(stripe << key_bits)
        ) >> key_bits - quotient_bits
        remainders = keys.copy()
        remainders[:, 0] &= np.uint64((1 << key_bits - quotient_bits) - 1)
        occupied = np.zeros(1 << quotient_bits, bool)
        run_ends = np.ones(len(keys), bool)
        occupied[quotients] = True
        run_ends[:-1] = quotients[1:] != quotients[:-1]
        return cls(stripe, key_bits, occupied, run_ends, remainders, counts)

    @property
    def _remainder_bits(self) -> int:
        return self.key_bits - (len(self.occupied) - 1).bit_length()

    @cached_property
    def _run_bounds(self) -> np.ndarray:
        """Start offset of each quotient's run, precomputing rank and select for all quotients."""
        run_lengths = np.zeros(len(self.occupied), np.int64)
        run_lengths[self.occupied] = np.diff(np.flatnonzero(self.run_ends), prepend=-1)
        return sizes_to_offsets(run_lengths)


def _first_occurrence_indices(sorted_keys: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_keys), bool)
    is_first[1:] = (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)
    return np.flatnonzero(is_first)


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)
