"""Minimal perfect hashes of words, with the words kept beside them.

The words of a shard are hashed into a row of bits of one and a half times
their number.  A bit that one word alone hits is that word's; the others try
again in a further, smaller row.  A word's slot is the number of bits set
before its own, so n words fill the slots 0 to n - 1.  A word outside the set
also reaches some slot, but the word kept there differs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

ROOM = 1.5


def digests(words: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8").reshape(-1, 2)


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = hashes[:, 0] + np.uint64(level) * (hashes[:, 1] | np.uint64(1))
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


@dataclass
class WordShard:
    """The words of one shard by slot."""
    sizes: list[int]    # bits of each row; a multiple of 64
    bits: np.ndarray    # all rows, 64 bits a value
    before: np.ndarray  # bits set before each value
    words: bytes        # the words by slot, joined
    ends: np.ndarray    # where each word ends

    @classmethod
    def build(cls, words: list[bytes]) -> WordShard:
        """The shard of different words."""
        hashes = digests(words)
        rows, left = [], np.arange(len(words))
        slots = np.zeros(len(words), np.int64)
        start = 0
        while len(left):
            size = int(len(left) * ROOM) // 64 * 64 + 64
            at = _places(hashes[left], len(rows), size)
            alone = np.bincount(at, minlength=size) == 1
            slots[left[alone[at]]] = start + at[alone[at]]
            rows.append(alone)
            left = left[~alone[at]]
            start += size
        bits = np.packbits(np.concatenate(rows), bitorder="little").view("<u8") if rows else np.zeros(0, np.uint64)
        ones = np.bitwise_count(bits).astype(np.int64)
        order = [words[i] for i in np.argsort(slots)]
        return cls([len(r) for r in rows], bits, np.cumsum(ones) - ones, b"".join(order),
                   np.cumsum([len(w) for w in order], dtype=np.int64))

    def __len__(self) -> int:
        return len(self.ends)

    def word(self, slot: int) -> bytes:
        return self.words[self.ends[slot - 1] if slot else 0:self.ends[slot]]

    def slots(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, -1 for words outside the shard."""
        found, start, left = np.full(len(words), -1, np.int64), 0, np.arange(len(words))
        for level, size in enumerate(self.sizes):
            at = start + _places(hashes[left], level, size)
            value, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (value >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(value & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
            start += size
        for i in np.flatnonzero(found >= 0).tolist():
            if self.word(found[i]) != words[i]:
                found[i] = -1
        return found
