"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a per-dataset or per-folder lookup table may have
# to be sent whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only after checking its row count.

    Lookup tables keyed by dataset or folder are small in practice, but
    nothing bounds them, so the count is checked first.  Beyond the limit
    the plain join stays: a shuffle on the join keys, with adaptive skew
    splitting for hot keys.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
