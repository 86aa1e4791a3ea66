"""Days whose landing files hold values distributed unlike the rest, such as amounts sent in cents."""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.runtime import staged


def _running(counts: DataFrame, *keys: str) -> DataFrame:
    """Adds ``upto``, the rows with a value up to this one, for each group of ``keys``.

    Ordered work runs within one range of values (``part``); what lies in lower ranges comes from one sum a range.
    """
    within = F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    lower = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy(*keys, "part").agg(F.sum("n").alias("sum"))
    before = sums.select(*keys, "part", F.coalesce(F.sum("sum").over(lower), F.lit(0)).alias("before"))
    return counts.withColumn("within", within).join(before, [*keys, "part"]).withColumn(
        "upto", F.col("within") + F.col("before")).drop("within", "before")


def _distances(rows: DataFrame, column: str, parts: int) -> DataFrame:
    """Per day, its rows and the largest difference between its distribution of ``column`` and that of all rows."""
    daily = staged(rows.groupBy("day", F.col(column).alias("value")).agg(F.count("*").alias("n")), "daily-values")
    values = daily.groupBy("value").agg(F.sum("n").alias("n")).repartitionByRange(parts, "value")
    overall = _running(staged(values.withColumn("part", F.spark_partition_id()), "value-ranges"))
    overall = overall.select(F.col("value").alias("v"), "part", F.col("n").alias("all_n"), F.col("upto").alias("all_upto"))
    by_day = _running(daily.join(overall, F.col("value").eqNullSafe(F.col("v"))).drop("v"), "day")
    totals = daily.groupBy("day").agg(F.sum("n").alias("rows")).crossJoin(F.broadcast(daily.agg(F.sum("n").alias("all_rows"))))
    # Between two values of a day only the other distribution rises, so the largest difference lies at or just below one of them.
    at = F.abs(F.col("upto") / F.col("rows") - F.col("all_upto") / F.col("all_rows"))
    below = F.abs((F.col("upto") - F.col("n")) / F.col("rows") - (F.col("all_upto") - F.col("all_n")) / F.col("all_rows"))
    return by_day.join(totals, "day").groupBy("day", "rows").agg(F.max(F.greatest(at, below)).alias("distance")).select(
        "day", F.lit(column).alias("column_name"), "rows", "distance")


def landing_day_drift(txn: DataFrame, columns: Sequence[str] = ("amount", "currency", "category"), chance: float = 1e-6,
                      parts: int = 64) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each landing day and column from all rows, and whether it is a drift.

    Values count as sent.  Null is a value of its own below all others, NaN lies above all numbers and texts are ordered by code point.
    An ordinary day is flagged with a probability of at most ``chance``.
    """
    rows = txn.select(F.to_date("ingested_at").alias("day"), *columns).where("day IS NOT NULL")
    found = _distances(rows, columns[0], parts)
    for column in columns[1:]:
        found = found.unionByName(_distances(rows, column, parts))
    return found.withColumn("drifted", F.col("distance") > F.sqrt(F.lit(log(2 / chance)) / (2 * F.col("rows"))))
