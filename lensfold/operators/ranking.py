"""Exact ranks inside large groups, spread over many tasks.

A window partitioned by the group puts a whole group in one task, and one
dataset may hold a third of all files.  When the sort key starts with a
uniform hash, the group can be cut into buckets by the hash's leading hex
digits.  Each group gets as many digits as its size needs: a small group is
one bucket, a group of ten billion rows gets 16**4 buckets of about 150,000
rows each (never more than ``BUCKET_ROWS``).  Rows are numbered inside their bucket only; the bucket counts, summed
in bucket order, give each bucket's first rank.

The input is saved once, then read by three passes: group sizes (a partial
aggregation, one row per group), bucket counts (the same, one row per
bucket, about one per half million rows) and the numbering, which shuffles the
rows once by group and bucket.  The size and count tables are broadcast
after their size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lensfold.operators.joins import broadcast_if_small
from lensfold.runtime import cut_lineage

# Rows per bucket the digits are chosen for, and the most digits used.
BUCKET_ROWS = 500_000
MAX_DIGITS = 6


def digits_for(rows: Column, bucket_rows: int = BUCKET_ROWS) -> Column:
    """Hex digits so that ``rows / 16**digits`` is at most ``bucket_rows``."""
    need = F.ceil(F.log(16.0, F.greatest(rows / float(bucket_rows), F.lit(1.0))) - F.lit(1e-9))
    return F.least(F.greatest(need, F.lit(0)), F.lit(MAX_DIGITS)).cast("int")


def rank_by_hash(df: DataFrame, keys: Sequence[str], hash_hex: Column, tie: str,
                 rank: str = "rank", size: str = "group_size",
                 bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add the 1-based rank of each row by ``(hash_hex, tie)`` within ``keys``.

    ``hash_hex`` must be a lowercase hex digest.  Also adds the group's row
    count as ``size``.  Equal to ``row_number()`` over the whole group.
    """
    keys = list(keys)
    b, h, d = "__b", "__h", "__d"
    hashed = cut_lineage(df.withColumn(h, hash_hex), "ranking")
    sizes = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias(size))
    sizes = broadcast_if_small(sizes.withColumn(d, digits_for(F.col(size), bucket_rows)))
    framed = hashed.join(sizes, keys).withColumn(b, F.expr(f"substring({h}, 1, {d})"))
    counts = framed.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    ow = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = broadcast_if_small(
        counts.select(*keys, b, F.coalesce(F.sum("__n").over(ow), F.lit(0)).alias("__before")))
    inner = Window.partitionBy(*keys, b).orderBy(F.col(h), F.col(tie))
    numbered = framed.withColumn("__r", F.row_number().over(inner))
    joined = numbered.join(offsets, [*keys, b])
    return joined.withColumn(rank, (F.col("__before") + F.col("__r")).cast("long")).drop(
        b, h, d, "__r", "__before")
