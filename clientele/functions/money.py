"""Money arithmetic.

Amounts are rounded by scaling first and rounding the scaled double, so
1.005 gives 1.0 (its double lies below the half cent) rather than the 1.01
that rounding the decimal text would give.  Sums of already rounded euro
amounts are taken in whole cents, which is exact and does not depend on the
order in which partitions are added up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(x: Column, places: int, half_even: bool = False) -> Column:
    """Round ``x`` to ``places`` decimals, halves away from zero (or to even)."""
    scale = float(10 ** places)
    fn = F.rint if half_even else F.round
    return fn(x * F.lit(scale)) / F.lit(scale)


def round2(x: Column, half_even: bool = False) -> Column:
    return round_to(x, 2, half_even)


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def cents(x: Column) -> Column:
    """Whole cents of a euro amount; null for null, NaN or infinite input."""
    return F.when(_finite(x), F.round(x * F.lit(100.0)).cast("long"))


def from_cents(c: Column) -> Column:
    return c.cast("double") / F.lit(100.0)


def sum_eur(x: Column) -> Column:
    """Rounded sum of a column of 2-decimal euro amounts, 0.0 when all are null.

    Summed in whole cents; a NaN or infinite value falls back to the float sum.
    """
    bad = F.count_if(x.isNotNull() & ~_finite(x))
    exact = from_cents(F.sum(cents(x)))
    return F.coalesce(F.when(bad > 0, round2(F.sum(x))).otherwise(exact), F.lit(0.0))
