"""Wavelet matrix: a sequence of integers as bit planes that answer rank and select.

Plane k holds bit k (highest first) of every value, in the order left by a stable
split of the plane before it: values with a 0 first, then those with a 1.  Access,
counting and occurrence lookup each touch one place per plane.  Ranks are sampled
every 512 bits, which adds a sixteenth to the planes' size.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK = 64  # bytes between two sampled ranks
_HEAD = struct.Struct("<4sBQ")
_MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, length: int, planes: np.ndarray, ranks: np.ndarray):
        self.length, self.planes, self.ranks = length, planes, ranks
        self.bits = len(planes)
        self.zeros = length - ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """``values``: non-negative integers below 2 ** bits."""
        n = len(values)
        blocks = -(-n // (8 * _BLOCK))
        planes = np.zeros((bits, blocks * _BLOCK), np.uint8)
        ranks = np.zeros((bits, blocks + 1), np.uint32)
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        for k in range(bits):
            ones = (values >> (bits - 1 - k) & 1).astype(bool)
            planes[k, :-(-n // 8)] = np.packbits(ones, bitorder="little")
            np.cumsum(np.bitwise_count(planes[k]).reshape(blocks, _BLOCK).sum(axis=1, dtype=np.uint32), out=ranks[k, 1:])
            # Places are found without a branch for each bit, which masks need.
            values = np.concatenate([values.take(np.flatnonzero(~ones)), values.take(np.flatnonzero(ones))])
        return cls(n, planes, ranks)

    def _rank1(self, k: int, at: np.ndarray) -> np.ndarray:
        """Ones of plane k before each position."""
        at = np.asarray(at, np.int64)
        block, byte, bit = at // (8 * _BLOCK), at // 8, at % 8
        inner = np.arange(_BLOCK)
        bytes_ = self.planes[k, np.minimum(block[..., None] * _BLOCK + inner, max(0, self.planes.shape[1] - 1))] if self.length else np.zeros((*at.shape, _BLOCK), np.uint8)
        whole = np.where(inner < (byte - block * _BLOCK)[..., None], np.bitwise_count(bytes_), 0).sum(axis=-1, dtype=np.int64)
        last = self.planes[k, np.minimum(byte, max(0, self.planes.shape[1] - 1))] if self.length else np.zeros(at.shape, np.uint8)
        return self.ranks[k, block].astype(np.int64) + whole + np.bitwise_count(last & ((1 << bit) - 1).astype(np.uint8))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        at = np.asarray(at, np.int64)
        out = np.zeros(at.shape, np.int64)
        for k in range(self.bits):
            one = self.planes[k, at // 8] >> (at % 8).astype(np.uint8) & 1
            before = self._rank1(k, at)
            at = np.where(one, self.zeros[k] + before, at - before)
            out = out << 1 | one
        return out

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences within [start, stop) lie after the last plane."""
        for k in range(self.bits):
            before = self._rank1(k, np.array([start, stop]))
            if value >> (self.bits - 1 - k) & 1:
                start, stop = (self.zeros[k] + before).tolist()
            else:
                start, stop = (np.array([start, stop]) - before).tolist()
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often a value occurs in [start, stop)."""
        if value >> self.bits:
            return 0
        first, last = self._range(value, start, self.length if stop is None else stop)
        return last - first

    def positions(self, value: int) -> np.ndarray:
        """Every position of a value, ascending."""
        if value >> self.bits:
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(value, 0, self.length))
        for k in reversed(range(self.bits)):
            one = value >> (self.bits - 1 - k) & 1
            at = self._select(k, at - self.zeros[k] if one else at, one)
        return at

    def _select(self, k: int, nth: np.ndarray, bit: int) -> np.ndarray:
        """Position of the nth (from 0) place of plane k that holds the bit."""
        held = self.ranks[k].astype(np.int64)
        if not bit:
            held = np.minimum(np.arange(len(held)) * 8 * _BLOCK, self.length) - held
        block = np.searchsorted(held, nth, side="right") - 1
        out = np.empty(len(nth), np.int64)
        for b in np.unique(block):
            here = block == b
            raw = np.unpackbits(self.planes[k, b * _BLOCK:(b + 1) * _BLOCK], bitorder="little")
            out[here] = b * 8 * _BLOCK + np.flatnonzero(raw == bit)[nth[here] - held[b]]
        return out

    def decode(self) -> np.ndarray:
        """The whole sequence: the splits are undone from the last plane up."""
        values = np.zeros(self.length, np.uint16 if self.bits <= 16 else np.uint32)
        for k in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[k], count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:self.zeros[k]]
            above[np.flatnonzero(ones)] = values[self.zeros[k]:] | values.dtype.type(1 << (self.bits - 1 - k))
            values = above
        return values

    def to_bytes(self) -> bytes:
        return _HEAD.pack(_MAGIC, self.bits, self.length) + self.ranks.tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, bits, n = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = -(-n // (8 * _BLOCK))
        ranks = np.frombuffer(data, "<u4", bits * (blocks + 1), _HEAD.size).reshape(bits, blocks + 1)
        planes = np.frombuffer(data, np.uint8, bits * blocks * _BLOCK, _HEAD.size + ranks.nbytes)
        return cls(n, planes.reshape(bits, blocks * _BLOCK), ranks)
