"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, every run of other characters than letters becomes one
space, and all 1- to 3-grams are hashed into a fixed number of buckets.  The
table of log probabilities (buckets x languages) is broadcast and whole
batches of texts are scored with it in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.sources.tables import read_table

BUCKETS, ORDERS = 1 << 16, (1, 2, 3)
# Labelled documents a model learns from, for each language.
TRAINING_DOCUMENTS = 3_000
UNKNOWN = "und"
# Characters of a very long text taken at a time, and of shorter texts together, each taking
# some 60 bytes of memory meanwhile.
BLOCK, TOGETHER = 1 << 20, 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own value if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint32)
    found = [i for i in range(0x32400) if chr(i).isalpha()]
    table[found] = found
    return table


def ngram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays: the number of a text, and the bucket of one n-gram of it."""
    def block(parts: list[str], owners: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
        owner = np.repeat(owners, [len(p) for p in parts])
        codes = _letters()[np.minimum(codes, 0x10FFFF)]
        kept = np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]
        codes, owner = codes[kept].astype(np.uint64), owner[kept]
        for n in ORDERS:
            if len(codes) < n:
                continue
            mixed = np.full(len(codes) - n + 1, n, np.uint64)
            for i in range(n):
                mixed = (mixed ^ codes[i:len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(31)
            inside = owner[:len(mixed)] == owner[n - 1:]
            if n == 1:
                inside &= codes != 32
            yield owner[:len(mixed)][inside], (mixed[inside] % np.uint64(BUCKETS)).astype(np.int64)

    parts: list[str] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        text = f" {text.lower()} " if text else ""
        for at in range(0, len(text), BLOCK):
            parts.append(text[at:at + BLOCK])
            owners.append(i)
            size += len(parts[-1])
            if size >= TOGETHER:
                yield from block(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield from block(parts, owners)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The languages found and their log probabilities, one row for each bucket.

    Learns from about ``documents`` rows of each language, picked by a hash of
    ``key``; fewer if there are fewer.  Rows with a null text or language are
    left out.  Without any row there are no languages.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = labelled.sparkSession.createDataFrame(pa.table({  # from Arrow, which starts no workers of its own
        "lang": pa.array(langs, pa.string()), "number": pa.array(range(len(langs)), pa.int32()),
        "share": pa.array([min(1.0, documents / sizes[x]) for x in langs], pa.float64())}))
    picked = rows.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("key", F.lit("train")), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("number", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = batch.number.to_numpy()
            for owner, bucket in ngram_buckets(batch.text.tolist()):
                cell, n = np.unique(number[owner].astype(np.int64) * BUCKETS + bucket, return_counts=True)
                yield pd.DataFrame({"cell": cell, "n": n})

    counts = np.zeros(len(langs) * BUCKETS)
    found = picked.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts[found.cell.to_numpy()] = found.n.to_numpy()
    counts = counts.reshape(len(langs), BUCKETS).T + 0.1
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def language_of(spark: SparkSession, text: Column | str, model: tuple[list[str], np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is the posterior probability of the predicted language, all
    languages being equally likely beforehand.  A null text, one without a
    letter, and every text under a model without languages give ``und`` and 0.
    Equal probabilities go to the language that sorts first.
    """
    langs, shared = model[0], spark.sparkContext.broadcast(model[1])

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        table = shared.value
        total, seen = np.zeros((len(texts), len(langs))), np.zeros(len(texts), bool)
        for owner, bucket in ngram_buckets(texts.tolist()):
            seen[owner] = True
            for i in range(len(langs)):
                total[:, i] += np.bincount(owner, table[bucket, i], len(texts))
        if not langs:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang_pred": np.where(seen, np.array(langs, object)[best], UNKNOWN),
                             "score": np.where(seen, score, 0.0)})

    return predict(text)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with the held-out fifth marked."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(spark, "text", model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")
