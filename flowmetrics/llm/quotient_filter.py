"""Counting quotient filters: compact, lossless counters of integer keys that merge like sorted lists.

A key is permuted, which spreads the keys evenly and can be undone, and split into
a quotient and a remainder. Entries stand in order of their quotients, so a quotient
needs no space of its own, only the length of its run. As the whole remainder is
kept, no two keys are ever confused and every key can be read back.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

ODD = 0x9E3779B97F4A7C15
#: Entries that a quotient has on average.
RUN = 4
#: Entries that are gathered before they are merged.
MERGE_AT = 1 << 20


@dataclass(frozen=True)
class Keys:
    """Keys of a number of bits, dealt by their leading bits to 2**``shard_bits`` filters."""

    bits: int
    shard_bits: int = 0

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.bits) - 1)

    def permute(self, keys: np.ndarray) -> np.ndarray:
        half = np.uint64((self.bits + 1) // 2)
        mixed = keys * np.uint64(ODD) & self._mask
        return (mixed ^ mixed >> half) * np.uint64(ODD) & self._mask

    def restore(self, permuted: np.ndarray) -> np.ndarray:
        half, back = np.uint64((self.bits + 1) // 2), np.uint64(pow(ODD, -1, 1 << 64))
        mixed = permuted * back & self._mask
        return (mixed ^ mixed >> half) * back & self._mask

    def shard(self, permuted: np.ndarray) -> np.ndarray:
        return permuted >> np.uint64(self.bits - self.shard_bits)

    def pack(self, permuted: np.ndarray, counts: np.ndarray) -> bytes:
        """A filter of one shard's distinct keys, which are permuted and sorted, and their counts."""
        left = self.bits - self.shard_bits
        quotient_bits = min(left, max(0, (len(permuted) // RUN).bit_length() - 1))
        width = left - quotient_bits
        quotients = (permuted & np.uint64((1 << left) - 1)) >> np.uint64(width)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits)
        rest = (permuted & np.uint64((1 << width) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (width + 7) // 8]
        large = counts > 254
        runs = runs.astype(np.min_scalar_type(int(runs.max(initial=0))))
        head = np.array([len(permuted), quotient_bits, runs.itemsize, int(large.sum())], "<u8")
        small = np.where(large, 255, counts).astype(np.uint8)
        return b"".join([head.tobytes(), runs.tobytes(), rest.tobytes(), small.tobytes(), counts[large].astype("<u8").tobytes()])

    def unpack(self, shard: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The sorted permuted keys of a filter and their counts."""
        size, quotient_bits, run_bytes, large = np.frombuffer(packed, "<u8", 4).tolist()
        width = self.bits - self.shard_bits - quotient_bits
        at = 32
        runs = np.frombuffer(packed, f"<u{run_bytes}", 1 << quotient_bits, at)
        at += runs.nbytes
        rest = np.zeros((size, 8), np.uint8)
        used = (width + 7) // 8
        rest[:, :used] = np.frombuffer(packed, np.uint8, size * used, at).reshape(size, used)
        at += size * used
        counts = np.frombuffer(packed, np.uint8, size, at).astype(np.int64)
        counts[counts == 255] = np.frombuffer(packed, "<u8", large, at + size)
        quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), runs)
        high = np.uint64(shard << (self.bits - self.shard_bits)) if self.shard_bits else np.uint64(0)
        return high | quotients << np.uint64(width) | rest.view("<u8").ravel(), counts

    def merge(self, shard: int, filters: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The sum of a shard's filters, as sorted permuted keys and counts."""
        total = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for packed in filters:
            waiting.append(self.unpack(shard, packed))
            size += len(waiting[-1][0])
            if size >= max(MERGE_AT, len(total[0])):
                total, waiting, size = add_sorted([total, *waiting]), [], 0
        return add_sorted([total, *waiting])


def add_sorted(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (keys, counts) into one such list; counts of equal keys are added."""
    keys, counts = (np.concatenate(column) for column in zip(*lists))
    order = np.argsort(keys, kind="stable")  # merges the runs that are sorted already
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts
