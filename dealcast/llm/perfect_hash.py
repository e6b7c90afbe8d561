"""A minimal perfect hash over 64-bit keys, built and probed with array operations."""

from __future__ import annotations

import io

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit keys spread evenly, differently for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers distinct keys 0..n-1 without storing them.

    Level by level, each key claims a slot of a bit array. Keys that are alone in their slot
    set its bit; the rest try the next level. A key's number is the count of bits set before
    its own. Other keys get an arbitrary number or -1, so callers keep a fingerprint by number.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))[:-1] for bits in levels]
        sizes = [int(bits.sum()) for bits in levels]
        self.first = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[:-1]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            slots = mix(keys, len(levels)) % np.uint64(2 * len(keys))
            taken = np.bincount(slots.astype(np.int64), minlength=2 * len(keys))
            levels.append(taken == 1)
            keys = keys[taken[slots.astype(np.int64)] > 1]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            slots = (mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[slots]
            found[left[hit]] = self.first[level] + self.before[level][slots[hit]]
            left = left[~hit]
        return found

    def dump(self, **arrays: np.ndarray) -> bytes:
        """The hash and arrays indexed by its numbers, as one value."""
        out = io.BytesIO()
        packed = {f"level{i}": np.packbits(bits) for i, bits in enumerate(self.levels)}
        np.savez(out, sizes=np.array([len(b) for b in self.levels], dtype=np.int64), **packed, **arrays)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> tuple[PerfectHash, dict[str, np.ndarray]]:
        with np.load(io.BytesIO(data)) as stored:
            arrays = {name: stored[name] for name in stored.files}
        sizes = arrays.pop("sizes")
        levels = [np.unpackbits(arrays.pop(f"level{i}"), count=int(n)).astype(bool) for i, n in enumerate(sizes)]
        return cls(levels), arrays
