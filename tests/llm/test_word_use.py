"""Token counts, source divergence and hard negatives against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lensfold.llm import divergence, hard_negatives, token_counts
from lensfold.llm.encoding import tokenizer_file
from lensfold.llm.perfect_hash import WordShard, digests

DOCS = "doc_id long, lang string, source string, text string, rank int"


@pytest.fixture(scope="module")
def model() -> str:
    try:
        return tokenizer_file(token_counts.MODEL)
    except KeyError:
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: shared and rare words, odd characters, repeated and empty rows."""
    rng = np.random.default_rng(3)
    words = ["the", "The", "weld", "seam", "naïve", "漢字", "x1y", "a-b", "été", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, ["en", "de", None][i % 3], ["a", "b", "ä", None, ""][i % 5],
             " ".join(rng.choice(words, 30, p=np.arange(29, 0, -1) / 435)), 0) for i in range(120)]
    rows += [(500, "en", "a", None, None), (501, "en", "only", "", 1), (502, "fr", "a", "seul ici", 1), (503, "fr", "b", "  \n\n ", 1),
             (None, "en", "a", "<s> no id </s>\t▁▁x ", 1), (7, "de", "b", "the the  the", 1), (7, "de", "b", "the the  the", 1),
             (504, "en", "b", "word " * 5000 + "z" * 3000, 1)]
    return spark.createDataFrame(rows, DOCS)


def test_words_keep_their_slots_and_strangers_have_none():
    words = [f"word{i}".encode() for i in range(5000)]
    shard = WordShard.build(words)
    slots = shard.slots(words, digests(words))
    assert sorted(slots) == list(range(5000))
    assert all(shard.word(s) == w for s, w in zip(slots, words, strict=True))
    others = [f"other{i}".encode() for i in range(5000)]
    assert (shard.slots(others, digests(others)) == -1).all()
    assert len(WordShard.build([])) == 0


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 10, 0])
def test_token_counts_equal_the_tokenizer(docs, model, frequent):
    import sentencepiece
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    got = Counter(tuple(r) for r in token_counts.token_counts(docs, model, frequent=frequent).collect())
    expected = Counter()
    for r in docs.collect():
        n = len(whole.encode(r.text or ""))
        expected[r.doc_id, len((r.text or "").encode()), n, n > 4096] += 1
    assert got == expected


def test_token_counts_of_no_documents(docs, model):
    assert token_counts.token_counts(docs.limit(0), model).count() == 0


def _expected_divergence(rows, least, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    texts = [(r.lang or "", r.source or "", [w.translate(lower) for w in re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]) for r in rows]
    expected = set()

    def shares(counts, kept):
        total = sum(counts[t] for t in kept)
        return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

    for lang in {t[0] for t in texts}:
        documents = Counter(t for x, _, terms in texts if x == lang for t in set(terms))
        kept = [t for t, n in documents.items() if n >= least]
        counts = {s: Counter(t for x, y, terms in texts if (x, y) == (lang, s) for t in terms) for x, s, _ in texts if x == lang}
        p, q = {s: shares(c, kept) for s, c in counts.items()}, shares(sum(counts.values(), Counter()), kept)
        for s in p:
            far = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            own = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(far)), ("term", sorted(own)[:top])):
                expected |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return expected


@pytest.mark.parametrize("sizes", [
    {}, {"broadcast_bytes": 1, "shard_bytes": 100, "tile_sources": 2, "tile_cells": 12}], ids=["whole", "in many parts"])
def test_divergence_equals_brute_force(docs, sizes):
    got = [tuple(r) for r in divergence.source_divergence(docs, least_documents=8, top=3, **sizes).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected_divergence(docs.collect(), 8, 3)


def test_divergence_of_no_documents(docs):
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def _expected_negatives(rows):
    used = {}
    for r in rows:
        if None not in (r.vec_id, r.label, r.embedding) and all(x is not None and abs(x) < 1000 for x in r.embedding):
            found = (r.label, [int(np.floor(256 * x)) for x in r.embedding])
            used[r.vec_id] = min(found, used.get(r.vec_id, found))
    out = []
    for anchor, (label, vector) in used.items():
        if anchor % 10:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v, strict=False)) for i, (_, v) in used.items()}
        order = sorted(used, key=lambda i: (-score[i], i))
        for p in [i for i in order if used[i][0] == label and i != anchor][:5]:
            found = [i for i in order if used[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(anchor, p, n, i, score[p], score[i]) for n, i in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"block": 3, "chunk": 20}], ids=["whole", "in tiles"])
def test_hard_negatives_equal_brute_force(spark, sizes):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 11))
    rows = [(i, (centres[i % 4] + rng.normal(size=11) * 0.7).tolist(), i % 3, i) for i in range(150)]
    rows += [(200 + i, rows[30][1], i % 3, 0) for i in range(12)]  # ties
    rows += [(300, None, 1, 0), (310, rows[0][1], None, 0), (320, [float("nan")] * 11, 1, 0), (330, [None, 1.0], 1, 0),
             (340, [float("inf")], 1, 0), (350, [], 1, 0), (360, [0.0] * 11, 2, 0), (370, [1.0, -2.0, 3.0], 0, 0),
             (None, rows[0][1], 0, 0), (10, rows[11][1], 2, 0), (10, rows[11][1], 2, 0), (380, [1e30] * 11, 0, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score int")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **sizes).collect()
    assert sorted(tuple(r) for r in got) == _expected_negatives(vectors.collect())
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.lit(False)).count() == 0
