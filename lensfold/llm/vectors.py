"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors are scaled to length one and rotated, which spreads their differences
evenly over the dimensions, and cut into blocks of a few dimensions.  Of two
vectors within the allowed squared distance at least one block stays within
its proportional share, so a range join on each block finds every link; the
union of its candidates is then verified on the full vectors.

Each block's space is cut into cells around sampled vectors.  A vector joins
its own cell and those that its range may reach.  Large cells are dealt out in
tiles of bounded size.  Within a tile a sweep along the block's main axes meets
only vectors whose ranges overlap there; far pairs are never evaluated.  A tile
returns link counts and a spanning forest of its links, never the pairs themselves.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm.components import connected_components
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table

BLOCK_DIMENSIONS = 8
# Vectors of one label for each cell; the most cells; vectors in half a tile.
CELL_VECTORS, MOST_CELLS, TILE_VECTORS = 50_000, 8_192, 4_096
# Points that share a window of the sweep, and the most strips along an axis.
SWEEP_POINTS, SWEEP_STRIPS = 32, 16
PLACED = "block int, cell int, home boolean"


@lru_cache(maxsize=4)
def _rotation(size: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and where its blocks begin."""
    turned = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    return turned, np.arange(0, size, BLOCK_DIMENSIONS)


def _turned(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, the same rotated, and the starts of the blocks."""
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # else squares of extreme values overflow
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rotation, starts = _rotation(x.shape[1])
    return x, x @ rotation, starts


def _budgets(size: int, starts: np.ndarray, cosine: float) -> np.ndarray:
    """Each block's share of the squared distance at the threshold."""
    return (2 - 2 * cosine) * np.diff(np.r_[starts, size]) / size + 1e-9


def cells_of(vectors: list[np.ndarray], pivots: dict[int, np.ndarray], cosine: float) -> list[list[tuple[int, int, bool]]]:
    """For each vector the cells it joins, as ``(block, cell, whether it is at home there)``.

    The home is the cell of the nearest pivot.  A vector also joins every cell
    that a point within its block's range could call home.
    """
    x, turned, starts = _turned(vectors)
    size = x.shape[1]
    out: list[list[tuple[int, int, bool]]] = [[] for _ in vectors]
    around = pivots.get(size)
    for b, (start, budget) in enumerate(zip(starts, _budgets(size, starts, cosine), strict=True)):
        if around is None:
            for row in out:
                row.append((b, 0, True))
            continue
        here, there = turned[:, start:start + BLOCK_DIMENSIONS], around[:, start:start + BLOCK_DIMENSIONS]
        far = ((here[:, None] - there[None]) ** 2).sum(axis=2)
        home = far.argmin(axis=1)
        between = np.sqrt(((there[home][:, None] - there[None]) ** 2).sum(axis=2))
        near = far - far[np.arange(len(far)), home][:, None] <= 2 * np.sqrt(budget) * between + 1e-9
        for i, c in zip(*np.nonzero(near), strict=True):
            out[i].append((b, int(c), bool(home[i] == c)))
    return out


def windows(left: np.ndarray, right: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of left points, each with all right points that may lie within ``reach`` of one of them.

    The points are cut into strips at least ``reach`` wide along their second and
    third main axis and sorted along the first.  A group lies in one strip and
    meets the part of the nine strips around it that it can reach.  If ``left`` is
    ``right``, a group meets itself first, and of the others only those not yet grouped.
    """
    centred = right - right.mean(axis=0)
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]  # a rotation, so distances stay
    width = np.maximum(reach, np.ptp(right @ axes, axis=0) / SWEEP_STRIPS)

    def swept(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[tuple[int, ...], tuple[int, int]]]:
        at = points @ axes
        strip = np.floor(at[:, 1:3] / width[1:3]).astype(np.int64)
        order = np.lexsort((at[:, 0], *strip.T))
        strip = strip[order]
        starts = np.flatnonzero(np.r_[True, (strip[1:] != strip[:-1]).any(axis=1)])
        return order, at[order, 0], {tuple(strip[a].tolist()): (a, b) for a, b in zip(
            starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True)}

    rows, x, strips = swept(left)
    others, y, around = (rows, x, strips) if left is right else swept(right)
    steps = list(itertools.product((0, -1, 1), repeat=min(2, left.shape[1] - 1)))
    for strip, (first, last) in strips.items():
        near = [around[k] for k in (tuple(map(int.__add__, strip, s)) for s in steps) if k in around]
        for at in range(first, last, SWEEP_POINTS):
            upto = min(at + SWEEP_POINTS, last)
            ends = (x[at] - reach, x[upto - 1] + reach)
            met = [others[max(low, at if left is right else 0):high] for low, high in (
                (a + np.searchsorted(y[a:b], ends[0]), a + np.searchsorted(y[a:b], ends[1], "right")) for a, b in near)]
            yield rows[at:upto], np.concatenate(met) if met else others[:0]


def range_join(left: np.ndarray, right: np.ndarray, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within a squared distance, in batches; each once if ``left`` is ``right``."""
    squares, others = (left ** 2).sum(axis=1), (right ** 2).sum(axis=1)
    found, size = [], 0
    for some, met in windows(left, right, np.sqrt(budget + 1e-9) + 1e-9):
        p, q = np.nonzero(squares[some][:, None] + others[met] - 2 * left[some] @ right[met].T <= budget + 1e-9)
        if left is right:
            p, q = p[p < q], q[p < q]
        if len(p):
            found.append((some[p], met[q]))
            size += len(p)
        if size > 100_000:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))
            found, size = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def compare_tile(rows: pd.DataFrame, block: int, first: int, second: int, cosine: float) -> pd.DataFrame:
    """``(id, links, root)`` of the tile's vectors: links at home here, and a linked vector.

    Compares part ``first`` with part ``second`` of a cell.  A pair counts in
    the first block whose budget it keeps, so no link is counted twice.
    """
    raw, turned, starts = _turned(rows.embedding.tolist())
    budgets = _budgets(raw.shape[1], starts, cosine)
    left, right = (np.flatnonzero(rows.part == p) for p in (first, second))
    here = turned[left, starts[block]:starts[block] + BLOCK_DIMENSIONS]
    there = here if first == second else turned[right, starts[block]:starts[block] + BLOCK_DIMENSIONS]
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    copies, home = rows.copies.to_numpy(), rows.home.to_numpy()
    for p, q in range_join(here, there, budgets[block]) if len(left) and len(right) else ():
        p, q = left[p], right[q]
        for k in range(0, len(p), 100_000):
            a, b = p[k:k + 100_000], q[k:k + 100_000]
            parts = np.add.reduceat((turned[a] - turned[b]) ** 2, starts, axis=1) <= budgets
            linked = (parts.argmax(axis=1) == block) & parts.any(axis=1) & (np.einsum("ij,ij->i", raw[a], raw[b]) >= cosine)
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b] * home[a])
            np.add.at(links, b, copies[a] * home[b])
            while len(a) and (root[a] != root[b]).any():  # hang both trees on the smaller root
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                while (root[root] != root).any():
                    root = root[root]
    ids = rows.id.to_numpy()
    found = (links > 0) | (root != np.arange(len(rows)))
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.98, embedding: str = "embedding",
                 label: str = "label", key: str = "vec_id") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector.

    Links join vectors of the same label and number of dimensions with a
    cosine of at least ``cosine``.  Vectors that are null, empty or zero or
    hold a null or non-finite component, and those with a null label, have no
    links.  Equal vectors are compared once.  Keys must be unique; an empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    same = ["label", "embedding"]
    classes = cut_lineage(usable.groupBy(*same).agg(F.min("id").alias("first"), F.count("id").alias("copies")), "vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    cells = min(MOST_CELLS, largest // CELL_VECTORS + 1)
    pivots: dict[int, np.ndarray] = {}
    if cells > 1:
        for size, rows_of in pd.DataFrame(
                [(len(r.embedding), r.embedding) for r in classes.orderBy(F.xxhash64("first")).limit(cells).collect()],
                columns=["size", "embedding"]).groupby("size"):
            pivots[size] = _turned([np.array(e) for e in rows_of.embedding])[1]
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    @F.pandas_udf(f"array<struct<{PLACED.replace(' ', ':').replace(',:', ',')}>>")
    def place(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), dtype=object)
        for _, some in embedding.groupby(embedding.map(len)):
            for at in range(0, len(some), 256):
                part = some.iloc[at:at + 256]
                for i, found in zip(part.index, cells_of(part.tolist(), shared.value, cosine), strict=True):
                    out[i] = [dict(zip(("block", "cell", "home"), x, strict=True)) for x in found]
        return out

    where = ["label", "size", "block", "cell"]
    placed = cut_lineage(classes.select("first", "label", F.size("embedding").alias("size"), F.explode(place("embedding")).alias("p"))
                         .select("first", "label", "size", "p.*"), "cells")
    parts = placed.groupBy(*where).agg(F.ceil(F.count("first") / TILE_VECTORS).cast("int").alias("parts"))
    tiles = placed.join(parts, where).withColumn("part", F.pmod(F.xxhash64("first"), "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    full = tiles.join(classes.select("first", "embedding", "copies"), "first").select(
        *where, "i", "j", "part", "home", F.col("first").alias("id"), "copies", "embedding")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return compare_tile(group, key[2], key[4], key[5], cosine)

    found = cut_lineage(full.groupBy(*where, "i", "j").applyInPandas(compare, "id long, links long, root long"), "links")
    groups = connected_components(found.toDF("a", "n", "b"))
    result = classes.join(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").join(
        groups.withColumnRenamed("node", "first"), "first", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return usable.join(result, same).select("id", "n_links", "component_id").union(
        rows.join(usable.select("id"), "id", "left_anti").select("id", F.lit(0).cast("long"), "id")).select(
        F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_vectors(read_table(spark, folder, "embeddings"))
