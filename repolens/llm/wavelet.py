"""A wavelet matrix: a sequence of integers as bit planes with rank and select.

The top plane holds the highest bit of each value in order. Each further plane
holds the next bit after the values were parted, in order, into those whose
last bit was 0 and those whose last bit was 1. One bit per value and plane is
stored; counts of set bits before each 64-bit word are derived on loading.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<4sBQ")
MAGIC = b"WVM1"


class _Plane:
    """One bit plane with rank and select."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed, self.size = packed, size
        padded = np.zeros(-(-len(packed) // 8) * 8, np.uint8)
        padded[: len(packed)] = packed
        ones = np.bitwise_count(padded).reshape(-1, 8).sum(axis=1, dtype=np.int64)
        self.before = np.concatenate(([0], np.cumsum(ones)))
        self.zeros = size - int(self.before[-1])

    def bit(self, at: int) -> int:
        return int(self.packed[at >> 3] >> (7 - (at & 7))) & 1

    def ones(self, end: int) -> int:
        """Set bits among the first ``end``."""
        word = end >> 6
        bits = np.unpackbits(self.packed[word * 8 : (end + 7) >> 3], count=end - (word << 6))
        return int(self.before[word]) + int(bits.sum())

    def place(self, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) bit of the given value."""
        counts = self.before if bit else (np.arange(len(self.before)) << 6) - self.before
        word = int(np.searchsorted(counts, nth, side="right")) - 1
        bits = np.unpackbits(self.packed[word * 8 : word * 8 + 8])
        return (word << 6) + int(np.flatnonzero(bits == bit)[nth - int(counts[word])])


class WaveletMatrix:
    """Access, counting and occurrence lookup without decoding the sequence."""

    def __init__(self, planes: list[np.ndarray], size: int) -> None:
        self._packed, self.size = planes, size
        self._ready: list[_Plane] | None = None

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """From unsigned integers below 2 ** ``bits``."""
        planes = []
        for shift in range(bits - 1, -1, -1):
            high = (values & values.dtype.type(1 << shift)) != 0
            planes.append(np.packbits(high))
            parts = values.take(np.flatnonzero(~high)), values.take(np.flatnonzero(high))
            values = np.concatenate(parts)
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        head = HEADER.pack(MAGIC, len(self._packed), self.size)
        return b"".join([head, *(plane.tobytes() for plane in self._packed)])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, bits, size = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        width = (size + 7) // 8
        body = np.frombuffer(data, np.uint8, bits * width, HEADER.size)
        return cls([body[i * width : (i + 1) * width] for i in range(bits)], size)

    @property
    def planes(self) -> list[_Plane]:
        if self._ready is None:
            self._ready = [_Plane(plane, self.size) for plane in self._packed]
        return self._ready

    def __getitem__(self, at: int) -> int:
        value = 0
        for plane in self.planes:
            bit, ones = plane.bit(at), plane.ones(at)
            value = value << 1 | bit
            at = plane.zeros + ones if bit else at - ones
        return value

    def _descend(self, value: int, at: int) -> int:
        for i, plane in enumerate(self.planes):
            ones = plane.ones(at)
            at = plane.zeros + ones if value >> (len(self.planes) - 1 - i) & 1 else at - ones
        return at

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs among the first ``end`` values."""
        if value >> len(self.planes):
            return 0
        return self._descend(value, end) - self._descend(value, 0)

    def count(self, value: int) -> int:
        return self.rank(value, self.size)

    def select(self, value: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``value``."""
        if not 0 <= nth < self.count(value):
            raise IndexError(nth)
        at = self._descend(value, 0) + nth
        for i, plane in reversed(list(enumerate(self.planes))):
            bit = value >> (len(self.planes) - 1 - i) & 1
            at = plane.place(bit, at - plane.zeros * bit)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence, undone plane by plane from the lowest."""
        kind = np.uint16 if len(self._packed) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for i, packed in enumerate(reversed(self._packed)):
            high = np.unpackbits(packed, count=self.size).view(bool)
            ones, zeros = np.flatnonzero(high), np.flatnonzero(~high)
            upper = np.empty(self.size, kind)
            upper[zeros] = values[: len(zeros)]
            upper[ones] = values[len(zeros) :] | kind(1 << i)
            values = upper
        return values
