"""Neighbours in an ordered sequence without one task per sequence.

A window partitioned only by the sequence key puts a whole sequence (a Kafka
partition, a metric series) into one task.  Here each sequence is cut into
buckets of its ordering column; neighbours are found inside a bucket, and
the rows at bucket edges take theirs from a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, keys: Sequence[str], order: str, bucket: Column | str,
                   carry: Sequence[str], prefix: str = "next_", following: bool = True) -> DataFrame:
    """Add the next (or previous) row's ``order`` and ``carry`` columns.

    ``order`` must be unique within ``keys``.  ``bucket`` must be a
    non-decreasing function of ``order`` (for example ``offset div 2^20`` or
    the UTC day of a timestamp), or the name of a column holding one; if the
    input is already partitioned by ``keys`` and that column, no row is
    shuffled again.  New columns are ``prefix + name``; they are null at the
    end (or start) of each sequence.
    """
    keys = list(keys)
    names = [order, *[c for c in carry if c != order]]
    if isinstance(bucket, str):
        b, framed = bucket, df
    else:
        b = "__bucket"
        framed = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(F.col(order).asc() if following else F.col(order).desc())
    local = framed
    for c in names:
        local = local.withColumn(prefix + c, F.lead(c).over(w))
    edge = F.struct(*[F.col(c) for c in names])
    pick = F.min_by if following else F.max_by
    summary = framed.groupBy(*keys, b).agg(pick(edge, F.col(order)).alias("__edge"))
    sw = Window.partitionBy(*keys).orderBy(F.col(b).asc() if following else F.col(b).desc())
    summary = summary.select(*[F.col(k).alias(f"__s_{k}") for k in [*keys, b]],
                             F.lead("__edge").over(sw).alias("__across"))
    # Null-safe keys: no not-null filter is inferred into the summary side,
    # so both sides read the same shuffled rows and Spark reuses the shuffle.
    on = None
    for k in [*keys, b]:
        cond = F.col(k).eqNullSafe(F.col(f"__s_{k}"))
        on = cond if on is None else on & cond
    joined = local.join(summary, on=on, how="left").drop(*[f"__s_{k}" for k in [*keys, b]])
    # All at once: the edge is told by the order column, which is filled here too.
    at_edge = F.col(prefix + order).isNull()
    return joined.withColumns({
        prefix + c: F.when(at_edge, F.col("__across")[c]).otherwise(F.col(prefix + c)) for c in names
    }).drop(b, "__across")


def with_running(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column, value: Column, name: str,
                 total: bool = False) -> DataFrame:
    """Add the greatest ``value`` of the rows up to each row's place, ties included; or their sum.

    ``bucket`` must be a non-decreasing function of ``order``.  Rows are compared
    within their bucket; what lies in earlier buckets comes from one row per
    bucket, so a long sequence is spread over many tasks.  Null values are passed over.
    """
    keys, b, pick = list(keys), "__bucket", F.sum if total else F.max
    framed = df.withColumns({b: bucket, "__order": order, "__value": value})
    here = Window.partitionBy(*keys, b).orderBy("__order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    buckets = framed.groupBy(*keys, b).agg(pick("__value").alias("__most")).select(
        *[F.col(k).alias(f"__s_{k}") for k in [*keys, b]], pick("__most").over(earlier).alias("__before"))
    on = [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in [*keys, b]]
    both = F.coalesce("__here", F.lit(0)) + F.coalesce("__before", F.lit(0)) if total else F.greatest("__here", "__before")
    return framed.withColumn("__here", pick("__value").over(here)).join(buckets, on, "left").withColumn(name, both).select(*df.columns, name)
