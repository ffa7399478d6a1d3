"""Static binary-fuse filters over 64-bit keys, built and queried with numpy.

A filter stores one byte per slot, about 1.2 slots per key. A stored key always
tests positive; another key does so with a chance of 1 in 256. Filters are
immutable, which suits snapshots that are never changed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalizing mix of each key with ``seed``."""
    with np.errstate(over="ignore"):
        x = keys + _U(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


@dataclass(frozen=True)
class FuseFilter:
    """Slots of an immutable key set; ``segment`` is the length of one window segment."""

    seed: int
    segment: int
    segments: int
    slots: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _places(keys, self.seed, self.segment, self.segments)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key, False only if it is certainly not stored."""
        at, mark = self._places(np.asarray(keys).astype(np.int64).view(_U))
        return (self.slots[at[0]] ^ self.slots[at[1]] ^ self.slots[at[2]]) == mark


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in consecutive segments for each key, and its one-byte mark."""
    x = _mix(keys, seed)
    y = _mix(x, seed + 1)
    first = (x >> _U(32)) % _U(segments)
    size = _U(segment)
    inner = [x & _U(0xFFFFFFFF), y >> _U(32), y & _U(0xFFFFFFFF)]
    at = np.stack([((first + _U(i)) * size + inner[i] % size).astype(np.int64) for i in range(3)])
    return at, (_mix(y, seed) & _U(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of ``keys`` (signed or unsigned 64-bit, repeats allowed).

    Keys are peeled off in layers: a key leaves once it is alone in one of its
    slots. Slots are then filled in reverse. A seed whose keys don't all peel
    is replaced by the next, with slightly more room.
    """
    keys = np.unique(np.asarray(keys).astype(np.int64).view(_U))
    n = len(keys)
    segment = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    for seed in range(1, 1000):
        room = 1.125 + 0.02 * seed + (0.4 if n < 100_000 else 0.0)
        segments = max(1, int(np.ceil(n * room / segment)))
        at, mark = _places(keys, seed, segment, segments)
        layers = _peel(at, (segments + 2) * segment)
        if layers is not None:
            slots = np.zeros((segments + 2) * segment, np.uint8)
            for key, slot in reversed(layers):
                a = at[:, key]
                slots[slot] = mark[key] ^ slots[a[0]] ^ slots[a[1]] ^ slots[a[2]]
            return FuseFilter(seed, segment, segments, slots)
    raise ValueError("no seed separates the keys")


def _peel(at: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of (keys, the slot each has to itself), or None if some keys never get one."""
    n = at.shape[1]
    count = np.bincount(at.ravel(), minlength=size)
    held = np.zeros(size, np.int64)  # per slot, the XOR of the keys there: the key itself once alone
    for row in at:
        np.bitwise_xor.at(held, row, np.arange(n))
    layers, left, touched = [], n, np.arange(size)
    while left:
        slot = touched[count[touched] == 1]
        key, first = np.unique(held[slot], return_index=True)
        if not len(key):
            return None
        layers.append((key, slot[first]))
        left -= len(key)
        for row in at[:, key]:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(held, row, key)
        touched = np.unique(at[:, key])
    return layers
