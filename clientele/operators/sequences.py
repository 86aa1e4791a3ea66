"""Ordered per-customer sequences that stay balanced when one customer is huge.

A window partitioned by customer puts the whole history of a customer in one
task.  One account may hold a third of all rows, so keys with at least
``min_rows`` rows are treated as hot: their rows are split into
time buckets of ``width_seconds`` and the window runs per (customer, bucket).
What crosses a bucket boundary -- the last value of the previous bucket, or
the totals of all earlier buckets -- comes from a small per-bucket summary
that is joined back.  Other customers keep a single bucket, so they cost
nothing extra.

A hot key also holds at least ``1/max_keys`` of all rows.  So there are never more than ``max_keys``
hot keys, whatever the data, and their list can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import epoch_seconds

MAX_HOT_KEYS = 100_000
MIN_HOT_ROWS = 100_000
BUCKET_SECONDS = 3600
NULL_BUCKET = -(2 ** 62)


def hot_keys(df: DataFrame, key: str, max_keys: int = MAX_HOT_KEYS, min_rows: int = MIN_HOT_ROWS) -> list:
    """Keys with at least ``min_rows`` rows and 1/max_keys of all rows; never more than max_keys of them.

    The count per key is partially aggregated before its shuffle.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    large = counts.where(F.col("_n") >= min_rows)
    hot = large.crossJoin(F.broadcast(total)).where(F.col("_n") * F.lit(max_keys) >= F.col("_total"))
    return [r[key] for r in hot.select(key).collect()]


def with_buckets(df: DataFrame, key: str, ts: str, min_rows: int = MIN_HOT_ROWS,
                 width_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``_hot`` and ``_b``: the time bucket for hot keys, 0 for all others."""
    hot = hot_keys(df, key, min_rows=min_rows)
    if not hot:
        return df.withColumns({"_hot": F.lit(False), "_b": F.lit(0).cast("long")})
    listed = df.sparkSession.createDataFrame([(k, True) for k in hot], f"{key} {df.schema[key].dataType.simpleString()}, _hot boolean")
    d = df.join(F.broadcast(listed), key, "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))
    # Rows without a time sort first; they get the smallest bucket so that the
    # join back on (key, bucket) also finds them.
    bucket = F.coalesce(F.floor(epoch_seconds(F.col(ts)) / F.lit(width_seconds)), F.lit(NULL_BUCKET))
    return d.withColumn("_b", F.when(F.col("_hot"), bucket).otherwise(F.lit(0)))


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                  min_rows: int = MIN_HOT_ROWS, width_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same key in ``order``.

    ``order[0]`` must be the zone-less timestamp that defines the buckets; rows
    where it is null sort first and form their own bucket.
    """
    d = with_buckets(df, key, order[0], min_rows, width_seconds)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    last_value = F.max(value) if value == order[0] else F.max_by(F.col(value), F.struct(*order))
    lagged = d.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    # The windowed rows are already partitioned by (key, bucket): the summary
    # and the join back shuffle only the one-row-per-bucket summary.
    summary = (
        lagged.where("_hot")
        .groupBy(key, "_b")
        .agg(last_value.alias("_last"))
        .withColumn("_prev", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
        .select(key, "_b", "_prev")
    )
    joined = lagged.join(summary, [key, "_b"], "left")
    patched = joined.withColumn(out, F.when(F.col("_first"), F.col("_prev")).otherwise(F.col(out)))
    return patched.drop("_hot", "_b", "_first", "_prev")


def with_running_totals(df: DataFrame, key: str, order: Sequence[str], sums: Mapping[str, Column],
                        peers: bool = False, min_rows: int = MIN_HOT_ROWS,
                        width_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds one inclusive running sum per entry of ``sums`` over each key's rows in ``order``.

    With ``peers`` the sum also includes rows equal in ``order`` (a RANGE frame).
    Null inputs add nothing; a sum over no values is 0.
    """
    d = with_buckets(df, key, order[0], min_rows, width_seconds)
    for name, col in sums.items():
        d = d.withColumn(f"_v_{name}", col)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    frame = (w.rangeBetween if peers else w.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    for name in sums:
        d = d.withColumn(name, F.sum(f"_v_{name}").over(frame))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = d.where("_hot").groupBy(key, "_b").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    summary = summary.select(key, "_b", *[F.sum(f"_t_{n}").over(earlier).alias(f"_o_{n}") for n in sums])
    joined = d.join(summary, [key, "_b"], "left")
    for name in sums:
        total = F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"_o_{name}"), F.lit(0))
        joined = joined.withColumn(name, total)
    drop = ["_hot", "_b"] + [f"_v_{n}" for n in sums] + [f"_o_{n}" for n in sums]
    return joined.drop(*drop)


def with_next(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
              min_rows: int = MIN_HOT_ROWS, width_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same key in ``order`` (null on the last row)."""
    d = with_buckets(df, key, order[0], min_rows, width_seconds)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    first_value = F.min(value) if value == order[0] else F.min_by(F.col(value), F.struct(*order))
    led = (d.withColumn(out, F.lead(value).over(w))
           .withColumn("_last", F.count(F.lit(1)).over(w.rowsBetween(1, 1)) == 0))
    summary = (
        led.where("_hot")
        .groupBy(key, "_b")
        .agg(first_value.alias("_first"))
        .withColumn("_next", F.lead("_first").over(Window.partitionBy(key).orderBy("_b")))
        .select(key, "_b", "_next")
    )
    joined = led.join(summary, [key, "_b"], "left")
    patched = joined.withColumn(out, F.when(F.col("_last"), F.col("_next")).otherwise(F.col(out)))
    return patched.drop("_hot", "_b", "_last", "_next")
