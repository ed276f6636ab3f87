"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are exact inner products of whole numbers.  A row is kept as bit planes,
packed to one byte for each plane and eight dimensions.  For each anchor all
256 subset sums of every eight dimensions are computed once; a row's bytes then
pick its sums from these tables, and the planes are added by shifting.

Blocks of anchors meet chunks of rows, so no task holds more than one of each.
The first meeting, within each label, finds the positives; the second, across
labels, the negatives that their scores allow.  Each returns a few rows for an
anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lensfold.operators.joins import broadcast_if_small
from lensfold.runtime import cut_lineage

ANCHORS, ROWS = 2_048, 16_384  # in a block and in a chunk
LARGEST = 1 << 23  # whole components below it keep all scores within 64 bits


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers (rows x dimensions) as bytes: rows x eights of dimensions x planes, in two's complement."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    bits = (values[:, :, None] >> np.arange(planes) & 1).astype(np.uint8)
    return np.packbits(bits.reshape(len(values), -1, 8, planes), axis=2, bitorder="little")[:, :, 0]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions the sums of all their subsets: eights x 256 x anchors."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + parts[:, i, None]
    return sums


def scores(sums: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products (rows x anchors) of rows given as bit planes."""
    total = np.zeros((len(rows), sums.shape[2]), sums.dtype)
    picked = np.empty_like(total)
    for plane in range(rows.shape[2] - 1, -1, -1):
        total <<= 1
        for part in range(min(len(sums), rows.shape[1])):  # a shorter vector counts as ending in zeros
            np.take(sums[part], rows[:, part, plane], axis=0, out=picked, mode="clip")
            total += picked
        if plane == rows.shape[2] - 1:  # the sign
            np.negative(total, out=total)
    return total


def _score_parts(anchors: pd.DataFrame, rows: pd.DataFrame, planes: int, small: bool):
    """``(first anchor, scores)`` for a few anchors at a time; scores are anchors x rows."""
    wide = max(map(len, rows.bits))
    bits = np.frombuffer(b"".join(x.ljust(wide, b"\0") for x in rows.bits), np.uint8).reshape(len(rows), -1, planes)
    size = max(map(len, anchors["values"]))
    values = np.stack([np.pad(v, (0, size - len(v))) for v in anchors["values"]]).astype(np.int32 if small else np.int64)
    for at in range(0, len(anchors), 128):
        sums = subset_sums(values[at:at + 128])
        yield at, np.concatenate([scores(sums, bits[i:i + 1024]) for i in range(0, len(bits), 1024)]).T


def best_positives(anchors: pd.DataFrame, rows: pd.DataFrame, planes: int, small: bool, most: int) -> pd.DataFrame:
    """The ``most`` best other rows of each anchor."""
    rows = rows.sort_values("id", ignore_index=True)
    ids, own, out = rows.id.to_numpy(), anchors.id.to_numpy(), []
    for at, found in _score_parts(anchors, rows, planes, small):
        for anchor, line in zip(own[at:], found, strict=False):
            some = np.flatnonzero(line >= np.partition(line, -most - 1)[-most - 1]) if len(line) > most else np.arange(len(line))
            some = some[ids[some] != anchor]
            some = some[np.argsort(-line[some].astype(np.int64), kind="stable")[:most]]
            out.append(pd.DataFrame({"anchor": anchor, "id": ids[some], "score": line[some].astype(np.int64)}))
    return pd.concat(out)


def best_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, planes: int, small: bool, most: int, percent: int) -> pd.DataFrame:
    """The ``most`` best rows of other labels that each positive's score allows."""
    rows = rows.sort_values("id", ignore_index=True)
    ids, labels, out = rows.id.to_numpy(), pd.factorize(pd.concat([rows.label, anchors.label]))[0], []
    of_anchor, labels = labels[len(rows):], labels[:len(rows)]
    for at, found in _score_parts(anchors, rows, planes, small):
        for i, line in enumerate(found, at):
            wanted = sorted({int(p["score"]) for p in anchors.positives.iloc[i]})
            some = np.flatnonzero((line <= wanted[-1]) & (line >= -(-percent * wanted[0] // 100)))
            some = some[labels[some] != of_anchor[i]]
            some = some[np.argsort(-line[some].astype(np.int64), kind="stable")]
            score = line[some].astype(np.int64)
            for p in wanted:
                first = np.searchsorted(-score, -p)
                last = min(first + most, np.searchsorted(-score, percent * -p // 100, "right"))
                if first < last:
                    out.append(pd.DataFrame({"anchor": anchors.id.iloc[i], "positive_score": p,
                                             "id": ids[some[first:last]], "score": score[first:last]}))
    return pd.concat(out) if out else pd.DataFrame(columns=["anchor", "positive_score", "id", "score"])


def _meet(anchors: DataFrame, rows: DataFrame, compare, schema: str, block: int, chunk: int) -> DataFrame:
    """Runs ``compare`` for every block of anchors and every chunk of rows with the same ``part``."""
    sizes = broadcast_if_small(anchors.groupBy("part").agg(F.ceil(F.count("id") / block).alias("blocks")).join(
        rows.groupBy("part").agg(F.ceil(F.count("id") / chunk).alias("chunks")), "part"))
    number = F.xxhash64("id", F.lit("tile"))
    left = anchors.join(sizes, "part").withColumn("block", F.pmod(number, "blocks")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    right = rows.join(sizes, "part").withColumn("chunk", F.pmod(number, "chunks")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keys = ["part", "block", "chunk"]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return compare(left, right) if len(left) and len(right) else pd.DataFrame(columns=[x.split()[0] for x in schema.split(", ")])

    return left.drop("blocks", "chunks").groupBy(*keys).cogroup(
        right.drop("blocks", "chunks").groupBy(*keys)).applyInPandas(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80, embedding: str = "embedding", label: str = "label", key: str = "vec_id",
                   block: int = ANCHORS, chunk: int = ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of ``floor(scale * component)``.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each of
    them the ``negatives`` best rows of other labels follow whose score is at
    most the positive's and at least ``percent`` % of it.  Equal scores are
    ordered by ``key``.

    Rows take no part if their key, label or vector is null, a component is null
    or not finite, or reaches 2^23 once scaled.  Of rows that share a key the
    one with the smallest label and vector counts.  Shorter vectors count as
    ending in zeros, empty ones score 0.  An empty table, or one without
    anchors, gives an empty result.
    """
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(embedding, lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))))
    rows = cut_lineage(usable.select(F.col(key).cast("long").alias("id"), is_anchor.alias("anchor"), F.struct(
        F.col(label).alias("label"), whole.alias("values")).alias("v")).groupBy("id").agg(
        F.min("v").alias("v"), F.max("anchor").alias("anchor")).select("id", "anchor", "v.*"), "vectors")
    high, size = rows.agg(F.max(F.array_max(F.transform("values", F.abs))), F.max(F.size("values"))).first()
    planes, small = (high or 0).bit_length() + 1, (size or 0) * (high or 0) ** 2 < 1 << 31

    @F.pandas_udf("binary")
    def packed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bit_planes(np.asarray(v, np.int64)[None], planes).tobytes())

    anchors = rows.where("anchor").select("id", "label", "values")
    rows = cut_lineage(rows.select("id", "label", packed("values").alias("bits")), "planes")

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = _meet(anchors.withColumn("part", F.col("label")), rows.withColumn("part", F.col("label")),
                   lambda a, r: best_positives(a, r, planes, small, positives), "anchor long, id long, score long", block, chunk)
    chosen = cut_lineage(chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")
    # Nothing lies between 80 % of a negative score and the score itself.
    asking = anchors.join(chosen.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "id")
    found = _meet(asking.withColumn("part", F.lit(0)), rows.withColumn("part", F.lit(0)),
                  lambda a, r: best_negatives(a, r, planes, small, negatives, percent),
                  "anchor long, positive_score long, id long, score long", block, chunk)
    best = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("anchor", "positive_score").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= negatives)
    return chosen.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(
        best, ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
