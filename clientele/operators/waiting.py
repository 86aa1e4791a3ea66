"""How customers come back: the wait until the next purchase, and each month's change of spend by kind of customer.

Both work on one row per customer and day (or month), so even the account with the most purchases stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import cents, from_cents
from clientele.operators.features import gap_days


def time_to_next_purchase(final_txn: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per month of first purchase, of the customers still waiting after so many days.

    Every timed transaction starts a wait.  A customer's last one is still open and lasts until the latest transaction of all; it
    counts among those waiting, never as ended.  Purchases of one day are less than 24 hours apart, so their waits take 0 days.
    """
    days = final_txn.where(F.col("timestamp").isNotNull()).groupBy("customer_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    latest = final_txn.agg(F.max("timestamp").alias("latest"))
    customer = Window.partitionBy("customer_id")
    after = days.select("*", F.min("day").over(customer).alias("began"),
                        F.lead("first").over(customer.orderBy("day")).alias("next")).crossJoin(F.broadcast(latest))
    same_day = F.struct(F.lit(0).cast("long").alias("days"), (F.col("n") - 1).alias("waits"), (F.col("n") - 1).alias("ended"))
    to_next = F.struct(gap_days(F.col("last"), F.coalesce("next", "latest")).alias("days"), F.lit(1).cast("long").alias("waits"),
                       F.col("next").isNotNull().cast("long").alias("ended"))
    waits = after.select(F.trunc("began", "month").alias("cohort_month"), F.explode(F.array(same_day, to_next)).alias("w"))
    lengths = waits.groupBy("cohort_month", "w.days").agg(F.sum("w.waits").alias("waits"), F.sum("w.ended").alias("ended"))
    # One row per cohort and length from here on.
    cohort = Window.partitionBy("cohort_month")
    waiting = lengths.withColumn("waiting", F.sum("waits").over(cohort.orderBy(F.desc("days")))).where("ended > 0")
    stayed = F.exp(F.sum(F.log1p(-F.col("ended") / F.col("waiting"))).over(cohort.orderBy("days")))
    return waiting.select("cohort_month", "days", "waiting", "ended",
                          F.when(F.col("ended") == F.col("waiting"), 0.0).otherwise(stayed).alias("still_waiting"))


def monthly_spend_bridge(final_txn: DataFrame) -> DataFrame:
    """Each month's change of euro spend against the month before, by kind of customer.

    A customer active in the month is new, returned (not active the month before) or spends more, less or the same;
    one active only in the month before is lost.  A month's rows add up to the change of total spend.
    """
    month = F.trunc(F.to_date("timestamp"), "month")
    spend = final_txn.where(F.col("timestamp").isNotNull()).groupBy("customer_id", month.alias("month")).agg(
        F.coalesce(F.sum(cents(F.col("amount_in_eur"))), F.lit(0)).alias("spend"))
    last = final_txn.agg(F.trunc(F.to_date(F.max("timestamp")), "month").alias("last"))
    order = Window.partitionBy("customer_id").orderBy("month")
    near = spend.select("month", "spend", F.lag("month").over(order).alias("prior"), F.lag("spend").over(order).alias("before"),
                        F.lead("month").over(order).alias("next"), F.add_months("month", 1).alias("after"))
    stayed = F.col("prior") == F.add_months("month", -1)
    change = F.when(stayed, F.col("spend") - F.col("before")).otherwise(F.col("spend"))
    kind = (F.when(F.col("prior").isNull(), "new").when(~stayed, "returned")
            .when(change > 0, "more").when(change < 0, "less").otherwise("same"))
    here = F.struct("month", kind.alias("kind"), change.alias("change"))
    gone = F.when((F.col("after") <= F.col("last")) & ~F.col("next").eqNullSafe(F.col("after")),
                  F.struct(F.col("after").alias("month"), F.lit("lost").alias("kind"), (-F.col("spend")).alias("change")))
    moves = near.crossJoin(F.broadcast(last)).select(F.explode(F.array_compact(F.array(here, gone))).alias("m")).select("m.*")
    return moves.groupBy("month", "kind").agg(F.count("*").alias("customers"), from_cents(F.sum("change")).alias("change_eur"))
