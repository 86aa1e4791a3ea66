"""Dated exchange rates: conversion with the rate in force and gaps in the rate series.

The rate table is small and does not grow with the transactions (currencies
times business days), so it is expanded to one row per currency and calendar
day and broadcast; the as-of lookup then becomes an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import round2
from clientele.functions.money import sum_eur


def effective_rates(fx: DataFrame) -> DataFrame:
    """Usable rates: non-null, and per (currency, rate_date) the latest publication."""
    w = Window.partitionBy("currency", "rate_date").orderBy(F.col("published_at").desc())
    usable = fx.where(F.col("rate_to_eur").isNotNull())
    return usable.withColumn("_pos", F.row_number().over(w)).where("_pos = 1").select(
        "currency", "rate_date", "rate_to_eur")


def rate_calendar(fx: DataFrame) -> DataFrame:
    """One row per currency and day from its first usable rate to the last day of the rate table, with the
    latest usable rate on or before that day."""
    eff = effective_rates(fx)
    span = eff.groupBy("currency").agg(F.min("rate_date").alias("_start"))
    span = span.crossJoin(F.broadcast(eff.agg(F.max("rate_date").alias("_stop"))))  # one row
    days = span.select("currency", F.explode(F.sequence("_start", "_stop")).alias("day"))
    joined = days.join(eff.withColumnRenamed("rate_date", "day").withColumn("rate_date", F.col("day")),
                       ["currency", "day"], "left")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select("currency", "day",
                         F.last("rate_date", ignorenulls=True).over(w).alias("rate_date"),
                         F.last("rate_to_eur", ignorenulls=True).over(w).alias("rate_to_eur"))


def with_dated_rate(final_txn: DataFrame, fx: DataFrame) -> DataFrame:
    """Adds rate_date, rate_to_eur and amount_in_eur_dated: the latest usable rate on or before
    the transaction date (null without a timestamp, for an unknown currency or before the first rate)."""
    calendar = rate_calendar(fx)
    last = effective_rates(fx).agg(F.max("rate_date").alias("_last"))  # later days have the rates of this one
    day = F.when(F.col("timestamp").isNotNull(), F.least(F.to_date("timestamp"), F.col("_last")))
    rows = final_txn.crossJoin(F.broadcast(last)).withColumn("day", day).drop("_last")
    joined = rows.join(F.broadcast(calendar), ["currency", "day"], "left").drop("day")
    return joined.withColumn("amount_in_eur_dated", round2(F.col("amount") * F.col("rate_to_eur")))


def dated_fx_conversion(final_txn: DataFrame, fx: DataFrame) -> DataFrame:
    """Final transactions converted with the latest usable rate on or before the transaction date."""
    return with_dated_rate(final_txn, fx).select(
        "transaction_id", "currency", "rate_date", "rate_to_eur", "amount_in_eur_dated")


def dated_fx_customer_spend(final_txn: DataFrame, fx: DataFrame) -> DataFrame:
    """Per customer: euro spend at the fixed rates, at the dated rates, and the difference."""
    dated = with_dated_rate(final_txn, fx)
    agg = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_eur(F.col("amount_in_eur")).alias("spend_fixed_eur"),
        sum_eur(F.col("amount_in_eur_dated")).alias("spend_dated_eur"))
    return agg.withColumn("difference_eur", round2(F.col("spend_dated_eur") - F.col("spend_fixed_eur")))


def fx_rate_gaps(fx: DataFrame) -> DataFrame:
    """Weekdays inside each currency's span without a usable rate, and days since the last one."""
    span = fx.groupBy("currency").agg(F.min("rate_date").alias("_start"), F.max("rate_date").alias("_stop"))
    days = span.select("currency", F.explode(F.sequence("_start", "_stop")).alias("day"))
    usable = fx.where(F.col("rate_to_eur").isNotNull()).select("currency", F.col("rate_date").alias("day")).distinct()
    marked = days.join(usable.withColumn("_ok", F.col("day")), ["currency", "day"], "left")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("_ok", ignorenulls=True).over(w)
    gaps = marked.withColumn("_prev", prev).where(F.col("_ok").isNull() & (F.dayofweek("day").between(2, 6)))
    return gaps.select("currency", "day", F.datediff("day", "_prev").alias("days_since_rate"))
