"""Mixing sources to target weights by fitting each source's budget exactly.

Documents are counted by source and exact length.  A source's budget beyond
whole passes over it is met by choosing how many documents of each length to
take once more: every length by its share, with a bounded knapsack over the
length counts that makes the sum exact.  Which documents of a length are taken is
decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.operators.ranking import rank_by_hash
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0
# The most words that are left to the knapsack, where documents are not longer.
KNAPSACK = 50_000


def words_in(text: Column | str) -> Column:
    """Number of words; white space is the space and the characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: Iterable[float] = WEIGHTS,
              most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Each source's target: its weight's share of all sizes, at most ``most`` times its size.

    Weights repeat over the sources in code point order, null last.  What a
    limit cuts off is shared by weight among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = list(weights)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target, free = float(sum(sizes.values())), {}, list(order)
    while free:
        unit = max(0.0, total - sum(target.values())) / sum(weight[s] for s in free)
        over = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not over:
            target |= {s: unit * weight[s] for s in free}
            break
        target |= {s: most * sizes[s] for s in over}
        free = [s for s in free if s not in target]
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum up to ``budget``.

    Short and long documents are taken in proportion.  Of a large budget all but
    the last part is dealt out by share; the last part, or a small budget, is
    met by a bounded knapsack that comes as near as the counts allow and, of
    all ways to do so, keeps close to the shares.
    """
    total = int((lengths * counts).sum())
    take = np.zeros(len(lengths), np.int64)
    if budget <= 0 or not total:
        return take
    if budget >= total:
        return counts.astype(np.int64)
    order = np.argsort(-lengths)
    if budget > KNAPSACK:  # what a length's share lacks to a whole document goes to the next shorter one
        dealt = np.floor(np.cumsum(counts[order] * ((budget - KNAPSACK // 2) / total)))
        take[order] = np.minimum(np.diff(dealt, prepend=0), counts[order])
    rest = budget - int((lengths * take).sum())
    for i in order:
        if lengths[i] and rest > KNAPSACK:
            more = min(int(counts[i] - take[i]), (rest - KNAPSACK // 2) // int(lengths[i]))
            take[i] += max(0, more)
            rest -= max(0, more) * int(lengths[i])
    # Sums that can be reached with the shortest lengths, as bits, for one length more each time.
    left = counts - take
    fitting = [int(i) for i in order[::-1] if 0 < lengths[i] <= rest and left[i]]
    reached, full = [1], (1 << (rest + 1)) - 1
    for i in fitting:
        now, size, more, some = reached[-1], int(lengths[i]), min(int(left[i]), rest // int(lengths[i])), 1
        while more:  # 1, 2, 4, ... copies make every number up to ``more``
            some = min(some, more)
            now |= (now << (size * some)) & full
            more -= some
            some *= 2
        reached.append(now)
    at, words, carry = reached[-1].bit_length() - 1, np.cumsum((lengths * left)[fitting]).tolist(), 0.5
    for n in range(len(fitting) - 1, -1, -1):
        i, size = fitting[n], int(lengths[fitting[n]])
        share, most = int(left[i]) * at / words[n] + carry, min(int(left[i]), at // size)
        near, carry = min(most, int(share)), share % 1
        some = next(x for away in range(most + 1) for x in (near + away, near - away)
                    if 0 <= x <= most and reached[n] >> (at - x * size) & 1)
        take[i] += some
        at -= some * size
    return take


def draw(key: str, seed: str = "mix") -> Column:
    """The hash by which rows of a source and size are taken once more, lowest first."""
    return F.md5(F.concat_ws(":", F.lit(seed), F.col(key).cast("string")))


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", seed: str = "mix",
        weights: Iterable[float] = WEIGHTS) -> DataFrame:
    """``key``, size, source, source_size, target, taken: the words that the mix takes of each row.

    ``taken`` is a whole multiple of ``size``, 0 for rows left out.  Null
    sources are a source of their own; rows of size 0 are never taken.  Equal
    hashes are ordered by ``key``.  The driver holds one number per source;
    each task holds one source's counts by length.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    rows = cut_lineage(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size")), "sizes")
    counts = cut_lineage(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "lengths")
    sizes = {r.source: int(r.n) for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("n")).collect()}
    targets = share_out(sizes, weights)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    plan = spark.createDataFrame(pa.table({  # from Arrow, which starts no workers of its own
        "source": pa.array(order, pa.string()), "number": pa.array(range(len(order)), pa.int64()),
        "source_size": pa.array([sizes[s] for s in order], pa.int64()), "target": pa.array([targets[s] for s in order], pa.float64())}))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        whole = int(group.source_size.iloc[0])
        target = int(round(group.target.iloc[0]))
        passes = target // whole if whole else 0
        group = group.sort_values("size")
        extra = fit_budget(group["size"].to_numpy(), group.docs.to_numpy(), target - passes * whole)
        return pd.DataFrame({"number": group.number, "size": group["size"], "passes": passes, "extra": extra})

    same = F.col("p.source").eqNullSafe(F.col("c.source"))
    chosen = cut_lineage(
        counts.alias("c").join(F.broadcast(plan).alias("p"), same)
        .select("number", "size", "docs", "source_size", "target")
        .groupBy("number").applyInPandas(fit, "number long, size long, passes long, extra long"), "choice")
    ranked = rank_by_hash(
        rows.alias("c").join(F.broadcast(plan).alias("p"), same).select("key", "size", "c.source", "number", "source_size", "target"),
        ["number", "size"], draw("key", seed), "key")
    return ranked.join(chosen, ["number", "size"]).select(
        F.col("key").alias(key), "size", "source", "source_size", "target",
        (F.col("size") * (F.col("passes") + (F.col("rank") <= F.col("extra")).cast("long"))).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the standard mix takes of every document."""
    return mix(read_table(spark, folder, "documents"), words_in("text")).drop("source")
