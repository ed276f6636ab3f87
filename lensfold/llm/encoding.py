"""Token ids of whole texts, with each different word encoded once per worker.

The tokenizers used here never join text across a single space between two
visible characters, nor a letter with a full stop or comma behind it.  A text
can be cut there and the parts encoded on their own.  Natural text repeats its
words, so each worker keeps the ids of the parts it has met, finds them again
by a 64-bit hash of their bytes, for many documents at a time, and hands only
new parts to the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

# Bytes hashed at a time, each taking some 100 bytes of memory meanwhile.
SLICE = 1 << 19
# A worker's table has 2 ** TABLE_BITS parts of 16 bytes each; it starts anew after so many ids.
TABLE_BITS, KEPT_IDS = 21, 6_000_000


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, and a random value per byte."""
    base = 0x9E3779B97F4A7C15
    ups = [np.multiply.accumulate(np.r_[1, np.full(SLICE, b, np.uint64)].astype(np.uint64))
           for b in (base, pow(base, -1, 1 << 64))]
    return ups[0], ups[1], np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of at most SLICE bytes; equal bytes have equal hashes."""
    up, down, value = _powers()
    sums = np.r_[np.uint64(0), np.cumsum(value[data] * up[:len(data)], dtype=np.uint64)]
    found = (sums[stops] - sums[starts]) * down[starts]
    return found ^ found >> np.uint64(29)


def _starts(data: np.ndarray) -> np.ndarray:
    """For each byte but the first, whether a part may begin there.

    Only plain ASCII and the accented letters C3 80 to C3 BF of UTF-8 count as
    visible; around all other characters the text stays whole.
    """
    plain = (data > 32) & (data < 127)
    accent = np.zeros(len(data), bool)
    accent[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    low = data | 32
    letter = ((low >= 97) & (low <= 122)) | accent
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & (plain | accent)[:-2] & (plain[2:] | (data[2:] == 0xC3))
    cut[1:] |= ((data[1:] == 44) | (data[1:] == 46)) & letter[:-1]
    return cut


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indices of the ranges, one range behind the other."""
    ends = np.cumsum(length)
    return np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes texts with one tokenizer file; special tokens' names are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A tokenizer that ignores case meets fewer different words in lower case.
        self.folds = self._encode(["A É"])[0] == self._encode(["a é"])[0]
        # Whether an id ends a word, or begins one, for tokenizers that mark either.
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.ends = np.array([t.endswith("</w>") for t in tokens])
        self.begins = np.array([t.startswith("Ġ") for t in tokens])
        self._forget()

    def _forget(self) -> None:
        """Empties the table: each part has one place, which a later part may take over."""
        self.hashes = np.zeros(1 << TABLE_BITS, np.uint64)
        self.first, self.count = np.zeros(1 << TABLE_BITS, np.int32), np.zeros(1 << TABLE_BITS, np.int32)
        self.store, self.stored = np.zeros(KEPT_IDS + SLICE, np.uint32), 0

    def _encode(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _encode_words(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words, and how many each has.

        They go to the tokenizer many at a time where its ids show where a
        word ends or begins; that takes half the time of single calls.
        """
        if self.ends.any() or self.begins.any():
            joined = ["".join(parts[i:i + 500]) for i in range(0, len(parts), 500)]
            ids = np.concatenate([np.array(x, np.uint32) for x in self._encode(joined)])
            last = np.flatnonzero(self.ends[ids] if self.ends.any() else np.r_[self.begins[ids[1:]], True])
            if len(last) == len(parts):
                return ids, np.diff(last, prepend=-1)
        return self._encode_each(parts)

    def _encode_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        got = self._encode(parts)
        count = np.fromiter(map(len, got), np.int64, len(got))
        return np.fromiter(chain.from_iterable(got), np.uint32, count.sum()), count

    def _learn(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Stores the ids of new parts; where each part's ids begin, and how many it has."""
        first, count = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int32)
        words = np.array([p[0] == " " and p[1:].isalpha() for p in parts])
        for some, encode in ((np.flatnonzero(words), self._encode_words), (np.flatnonzero(~words), self._encode_each)):
            if len(some):
                ids, n = encode([parts[i] for i in some])
                if self.stored + len(ids) > len(self.store):
                    self.store = np.r_[self.store[:self.stored], np.zeros(len(ids) + SLICE, np.uint32)]
                self.store[self.stored:self.stored + len(ids)] = ids
                first[some], count[some] = self.stored + np.cumsum(n) - n, n
                self.stored += len(ids)
        return first, count

    def _slice(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of texts that together have at most SLICE bytes."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        cut = _starts(data)
        cut[np.r_[0, ends[:-1]]] = True
        starts = np.flatnonzero(cut)
        stops = np.r_[starts[1:], len(data)]
        hashes = span_hashes(data, starts, stops)
        if self.stored > KEPT_IDS:
            self._forget()
        place = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        first, count = self.first[place], self.count[place]
        new = np.flatnonzero((self.hashes[place] != hashes) | (count == 0))
        if len(new):
            different, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            example, raw = new[example], data.tobytes()
            begin, n = self._learn([raw[a:b].decode("utf-8", "replace")
                                    for a, b in zip(starts[example].tolist(), stops[example].tolist(), strict=True)])
            first[new], count[new] = begin[which], n[which]
            own = place[example]
            self.hashes[own], self.first[own], self.count[own] = different, begin, n
        ids = self.store[ranges(first, count)]
        # Ids up to the last part of each text.
        upto = np.cumsum(count)[np.searchsorted(starts, ends) - 1]
        return np.split(ids, upto[:-1])

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids, as unsigned 32-bit integers; null is empty."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        todo: list[tuple[int, bytes]] = []
        size = 0

        def flush() -> None:
            nonlocal size
            if todo:
                for (i, _), x in zip(todo, self._slice([t for _, t in todo]), strict=True):
                    out[i] = x
            todo.clear()
            size = 0

        for i, text in enumerate(texts):
            if not text:
                continue
            if self.folds and "Σ" not in text:  # whose lower case depends on its place
                text = text.lower()
            raw = text.encode("utf-8", "replace")
            if len(raw) > SLICE:
                out[i] = self._long(raw)
                continue
            if size + len(raw) > SLICE:
                flush()
            todo.append((i, raw))
            size += len(raw)
        flush()
        return out

    def _long(self, raw: bytes) -> np.ndarray:
        """The ids of a text of any length, cut at places where parts may begin."""
        found, at = [], 0
        while len(raw) - at > SLICE:
            cuts = np.flatnonzero(_starts(np.frombuffer(raw[at:at + SLICE], np.uint8)))
            if not len(cuts):  # no safe place: one part, whatever its size
                return np.concatenate([*found, np.array(self._encode([raw[at:].decode("utf-8")])[0], np.uint32)])
            found += self._slice([raw[at:at + cuts[-1]]])
            at += int(cuts[-1])
        return np.concatenate([*found, *self._slice([raw[at:]])])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
