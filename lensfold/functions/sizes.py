"""Byte counts as short human-readable text, computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display units, one per power of 1024, largest last.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")

# Below 2**53 bytes, length / 1024**i is exact in binary floating point, so
# rounding the exact quotient equals rounding the double.
_EXACT_LIMIT = 2 ** 53


def _unit_index(n: Column) -> Column:
    expr = F.lit(0)
    for i in range(1, len(SIZE_UNITS)):
        expr = F.when(n >= F.lit(1024 ** i), F.lit(i)).otherwise(expr)
    return expr


def human_size(length: Column | str) -> Column:
    """``0B``, ``512.0 B``, ``1.12 KB``, ``1024.0 KB``, ``3.0 GB`` ...

    The unit is the largest power of 1024 not above the size (integer
    thresholds, capped at PB).  The quotient is rounded to two decimals with
    ties to even on its exact binary value, and printed the shortest way that
    keeps at least one decimal, as Python prints a float.  Null and negative
    sizes give null.
    """
    n = F.col(length) if isinstance(length, str) else length
    i = _unit_index(n)
    scaled = n * F.lit(100)
    exact_cents = F.lit(None).cast("long")
    for k in range(len(SIZE_UNITS)):
        if k == 0:
            cents_k = scaled
        else:
            shift = 10 * k
            floor_q = F.shiftright(scaled, shift)
            rem = scaled - F.shiftleft(floor_q, shift)
            half = F.lit(1 << (shift - 1))
            up = (rem > half) | ((rem == half) & (F.pmod(floor_q, F.lit(2)) == 1))
            cents_k = floor_q + F.when(up, 1).otherwise(0)
        exact_cents = F.when(i == k, cents_k).otherwise(exact_cents)
    approx_cents = F.bround(n.cast("double") / F.pow(F.lit(1024.0), i), 2) * 100
    cents = F.when(n < F.lit(_EXACT_LIMIT), exact_cents).otherwise(
        F.round(approx_cents).cast("long"))
    whole = F.floor(cents / 100).cast("long")
    frac = F.pmod(cents, F.lit(100))
    frac_text = (
        F.when(frac == 0, F.lit("0"))
        .when(F.pmod(frac, F.lit(10)) == 0, (frac / 10).cast("int").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    unit = F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), i + 1)
    text = F.concat(whole.cast("string"), F.lit("."), frac_text, F.lit(" "), unit)
    return (
        F.when(n.isNull() | (n < 0), F.lit(None).cast("string"))
        .when(n == 0, F.lit("0B"))
        .otherwise(text)
    )
