"""Near-duplicate documents by min-max hashing over word shingles.

Each permutation of the shingles yields two signature values, the smallest and
the largest, so half the hashing gives the same number of unbiased estimates.
Bands of values put similar documents into common buckets; what shares a
bucket is a candidate, and every link is confirmed on the full shingle sets.

Documents with equal sets are one class from the start.  Within a bucket
candidates are first compared with a single member only; where that leaves a
bucket in several components, with a member picked anew for each bucket.  What
is still apart within a bucket is compared by sketches of a few bytes.  Only
documents with a likely partner are then compared in full, in tiles of bounded
size that return links only.
Thousands of near copies so cost a few comparisons each, and no link between
different texts is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm.components import connected_components
from lensfold.llm.encoding import SLICE, ranges, span_hashes
from lensfold.operators.joins import broadcast_if_small
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table

# Two documents at the threshold of 0.8 miss each other in all bands once in 40,000 times.
BANDS, BAND_VALUES = 45, 7
# A sketch has a bit for each signature value, in 64-bit words.  Of 316 bits documents at
# the threshold differ in 32 +- 5.3.
SKETCH_WORDS, MOST_DIFFERING = 5, 62
# Documents of a bucket, and bytes of a family's texts, in half a tile.
BUCKET_PART, FAMILY_PART = 4_096, 8 << 20
BROADCAST_IDS = 2_000_000
# Texts that a task hashes at a time.
TEXTS = 500
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
FEATURES = "id long, n_shingles long, set_a long, set_b long, sketch array<long>, bands array<long>"


def word_hashes(text: str, table: bytes = LOWER) -> np.ndarray:
    """A 64-bit hash of each word, after ``table`` has replaced each byte; A to Z count as lower case."""
    raw, found, at = text.encode("utf-8", "replace").translate(table), [], 0
    while at < len(raw):
        data = np.frombuffer(raw[at:at + SLICE], np.uint8)
        space = np.r_[True, SPACES[data], True]
        starts, stops = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
        if at + SLICE < len(raw) and len(stops) and stops[-1] == len(data):  # the last word may go on
            if starts[-1] == 0:
                end = next((i for i in range(at + SLICE, len(raw)) if SPACES[raw[i]]), len(raw))
                found.append(np.array([xxhash.xxh3_64_intdigest(raw[at:end])], np.uint64))
                at = end
                continue
            data, starts, stops = data[:starts[-1]], starts[:-1], stops[:-1]
        found.append(span_hashes(data, starts, stops))
        at += len(data)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted different hashes of ``size`` words in a row; of all words if there are fewer."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:len(words) - size + 1 + i]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share at least ``percent`` of their union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


@lru_cache(maxsize=1)
def _permutations() -> np.ndarray:
    count = (BANDS * BAND_VALUES + 1) // 2
    return np.random.default_rng(7).integers(1 << 62, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation."""
    by = _permutations()
    low, high = np.full(len(by), (1 << 64) - 1, np.uint64), np.zeros(len(by), np.uint64)
    for at in range(0, len(found), 4096):
        mixed = found[at:at + 4096, None] * by
        np.minimum(low, mixed.min(axis=0), out=low)
        np.maximum(high, mixed.max(axis=0), out=high)
    return np.concatenate([low, high])


def _features(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    names, types = [x.split()[0] for x in FEATURES.split(", ")], [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
    odd = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for at in range(0, len(batch), TEXTS):  # few texts at a time become Python strings
            rows = []
            for key, text in zip(*(c.to_pylist() for c in batch.slice(at, TEXTS).columns), strict=True):
                found = shingles(text, size)
                if not len(found):
                    rows.append((key, 0, 0, 0, [], []))
                    continue
                values = signature(found)
                bits = np.zeros(64 * SKETCH_WORDS, np.uint8)
                bits[:len(values)] = (values * odd) >> np.uint64(63)
                sketch = np.packbits(bits).view(np.int64)
                bands = np.arange(BANDS, dtype=np.uint64)
                for row in values[:BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES).T:
                    bands = (bands ^ row) * odd
                    bands ^= bands >> np.uint64(29)
                whole = np.array([found.sum(), np.bitwise_xor.reduce((found ^ odd) * odd)], np.uint64).view(np.int64)
                rows.append((key, len(found), *whole.tolist(), sketch, bands.view(np.int64)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _likely(x: str, y: str, percent: int) -> Column:
    """Whether two documents' set sizes and sketches allow them to be similar."""
    differ = sum(F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH_WORDS))
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (differ <= MOST_DIFFERING) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def _sketch_links(rows: pd.DataFrame, first: int, second: int, percent: int) -> pd.DataFrame:
    """Pairs that connect all documents which sketches find likely between two parts of a bucket, across components."""
    sketches = np.stack(rows.sketch.tolist()).astype(np.int64)
    rows = rows.drop(columns="sketch")
    size, ids, part = rows.n_shingles.to_numpy(), rows.id.to_numpy(), rows.part.to_numpy()
    component = np.unique(rows.component, return_inverse=True)[1]
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    root = np.arange(len(rows))
    for at in range(0, len(left), 64):
        some = left[at:at + 64]
        likely = component[some][:, None] != component[right]
        differ = np.zeros(likely.shape, np.int16)
        for i in range(SKETCH_WORDS):
            differ += np.bitwise_count(sketches[some, i][:, None] ^ sketches[right, i])
        low, high = np.minimum(size[some][:, None], size[right]), np.maximum(size[some][:, None], size[right])
        x, y = np.nonzero(likely & (differ <= MOST_DIFFERING) & (100 * low >= percent * high))
        x, y = some[x], right[y]
        while (root[x] != root[y]).any():  # hang both trees on the smaller root
            least = np.minimum(root[x], root[y])
            np.minimum.at(root, root[x], least)
            np.minimum.at(root, root[y], least)
            while (root[root] != root).any():
                root = root[root]
    found = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": ids[found], "b": ids[root[found]]})


def _tile_links(rows: pd.DataFrame, first: int, second: int, size: int, percent: int) -> pd.DataFrame:
    """Links between documents of different components in two parts of a family.

    A document shares at least one of its rarest shingles with every similar
    one, if so many are looked at that no similar set can lack them all.  Those
    that do are compared in full.
    """
    sets = [shingles(t, size) for t in rows.text]
    rows = rows.drop(columns="text")
    lengths = np.array([len(x) for x in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    del order
    ids, part = rows.id.to_numpy(), rows.part.to_numpy()
    component = np.unique(rows.component, return_inverse=True)[1]
    a, b = [], []
    for i in np.flatnonzero(component != np.bincount(component).argmax()):
        low = np.searchsorted(values, sets[i])
        found = np.searchsorted(values, sets[i], "right") - low
        needed = -(-percent * lengths[i] // 100)
        rare = np.argsort(found, kind="stable")[:lengths[i] - needed + 1]
        near = np.unique(owner[ranges(low[rare], found[rare])])
        near = near[(part[near] == first + second - part[i]) & (component[near] != component[i])]
        if len(near) > 100:  # all at once, by where the shingles occur
            shared = np.bincount(owner[ranges(low, found)], minlength=len(rows))[near]
            near = near[100 * shared >= percent * (lengths[near] + lengths[i] - shared)]
        else:
            near = np.array([j for j in near if similar(sets[i], sets[j], percent)], np.int64)
        one_each = np.unique(component[near], return_index=True)[1]  # a link per component joins all
        a += [ids[i]] * len(one_each)
        b += ids[near[one_each]].tolist()
    return pd.DataFrame({"a": a, "b": b}, dtype=np.int64)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every document.

    Documents are linked if their shingle sets share ``percent`` of their
    union.  ``component_id`` is the smallest key reachable over links, and that
    document is kept.  Null texts and texts without a word have no shingles
    and no links.  Rows that repeat a key share its group.  A row without a key
    is kept, with a null component, unless its set is that of a document with
    one.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    features = cut_lineage(texts.mapInArrow(lambda batches: _features(batches, shingle_words), FEATURES), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    full = features.where("n_shingles > 0")
    classes = cut_lineage(full.groupBy(*same).agg(F.min("id").alias("first")), "classes")
    buckets = full.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select(
        "id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("id").alias("n")).where("n > 1").drop("n")
    members = cut_lineage(buckets.join(shared, "bucket"), "buckets")
    about = full.select("id", F.struct("n_shingles", "sketch").alias("about"))

    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
        last, found = None, None
        out = []
        for x, y in zip(a, b, strict=True):
            if y is not last and y != last:
                last, found = y, shingles(y, shingle_words)
            out.append(similar(shingles(x, shingle_words), found, percent))
        return pd.Series(out, dtype=bool)

    def texts_of(ids: DataFrame) -> DataFrame:
        """The texts of some documents; other texts are not shuffled while the ids are few enough to broadcast."""
        return cut_lineage(texts.join(broadcast_if_small(ids, BROADCAST_IDS), "id", "left_semi"), "texts")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` whose full sets are similar."""
        pairs = cut_lineage(pairs.select("a", "b").distinct(), "pairs")
        some = texts_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        return cut_lineage(pairs.join(some.toDF("a", "text_a"), "a").join(some.toDF("b", "text_b"), "b")
                           .where(confirmed("text_a", "text_b")).select("a", "b"), "links")

    def with_one(pairs: DataFrame) -> DataFrame:
        """Those of the pairs that may be similar by their sizes and sketches."""
        return pairs.join(about.toDF("a", "x"), "a").join(about.toDF("b", "y"), "b").where(_likely("x", "y", percent))

    def split_buckets() -> DataFrame:
        """Members of buckets that hold several components, with one member of the bucket."""
        placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
            "bucket", "id", F.coalesce("component", "id").alias("component"))
        split = placed.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max_by(F.struct("id", "component"), F.xxhash64("id", "bucket")).alias("one")).where("low < high")
        return placed.join(split.select("bucket", "one"), "bucket")

    def in_tiles(rows: DataFrame, group: str, parts: Column) -> DataFrame:
        """The rows of each group in ``parts`` parts, each part together with each other one as tile ``(i, j)``."""
        sizes = rows.groupBy(group).agg(F.ceil(parts).alias("parts"))
        return rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumns(
            {"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("parts", "other")

    found = links(with_one(members.where("id <> hub").groupBy("id").agg(F.min("hub").alias("hub")).toDF("a", "b")))
    groups = connected_components(found)
    found = found.union(links(with_one(split_buckets().where("component <> one.component").select(
        F.col("id").alias("a"), F.col("one.id").alias("b")).distinct())))
    groups = connected_components(found)
    rest = cut_lineage(split_buckets().select("bucket", "id", "component").join(
        full.select("id", "n_shingles", "sketch"), "id"), "rest")
    likely = cut_lineage(in_tiles(rest, "bucket", F.count("id") / BUCKET_PART).groupBy("bucket", "i", "j").applyInPandas(
        lambda key, rows: _sketch_links(rows, key[1], key[2], percent), "a long, b long").distinct(), "likely")
    families = connected_components(likely).toDF("id", "family")
    placed = cut_lineage(texts_of(families.select("id")).join(families, "id").join(
        groups.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id")), "families")
    found = found.union(cut_lineage(in_tiles(placed, "family", F.sum(F.octet_length("text")) / FAMILY_PART).groupBy("family", "i", "j").applyInPandas(
        lambda key, rows: _tile_links(rows, key[1], key[2], shingle_words, percent), "a long, b long"), "links"))
    groups = connected_components(found)
    result = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return features.join(result, same, "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), component.isNull()).alias("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
