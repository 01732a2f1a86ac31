"""NumPy helpers for the ragged data inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Rows of unequal length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Each row as the bytes of its values."""
        width = self.values.nbytes // max(len(self.values), 1)
        buffers = (self.offsets * width).astype(np.int32), self.values.ravel()
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, *map(pa.py_buffer, buffers)]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def where(self, keep: np.ndarray) -> "Ragged":
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def as_sets(self, repeats: int = 1) -> "Ragged":
        """Each row sorted, and with no value more than ``repeats`` times."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            values[start:end].sort()
        keep = run_start_mask(values)
        keep[self.offsets[self.offsets < len(values)]] = True
        for _ in range(repeats - 1):
            keep[1:] = keep[1:] | keep[:-1]
        return Ragged(values, self.offsets).where(keep)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + size)``, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(np.sum(sizes)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), dtype=bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers, with the constants of the SplitMix64 generator."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


class HashLookup:
    """Finds hashes in a sorted array of them, starting from a table of their leading bits."""

    def __init__(self, known: np.ndarray):
        self._known = np.append(known, np.iinfo(np.int64).max)
        bits = min(24, len(known).bit_length() + 3)
        self._shift = 64 - bits
        self._middle = 1 << (bits - 1)
        floors = np.arange(-self._middle, self._middle) << self._shift
        self._first = np.searchsorted(known, floors).astype(np.int32)

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands among the known ones, or -1."""
        at = self._first[(hashes >> self._shift) + self._middle]
        behind = np.flatnonzero(self._known[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self._known[at[behind]] < hashes[behind]]
        return np.where(
            (self._known[at] == hashes) & (at < len(self._known) - 1), at, -1
        )
