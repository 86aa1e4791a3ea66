"""Distinct customers and median purchase of any period, from one small summary a day.

Daily numbers of distinct customers can't be added up, since a customer may come on several days.  The summaries are
sketches, which can: a HyperLogLog sketch of the customers (standard error 0.8%) and a KLL sketch of the amounts (rank error
below 0.5%), some 20 KB together however many rows a day has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_BITS = 14
KLL_SIZE = 800


def daily_summaries(final_txn: DataFrame) -> DataFrame:
    """One row a day with timed transactions: its sketches of customers and euro amounts, and the number of amounts."""
    timed = final_txn.where(F.col("timestamp").isNotNull())
    return timed.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(HLL_BITS)).alias("customers"),
        F.kll_sketch_agg_double("amount_in_eur", F.lit(KLL_SIZE)).alias("amounts"),
        F.count("amount_in_eur").alias("n_amounts"))


def active_customers(summaries: DataFrame, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimates for the ``lengths`` days up to each day with transactions, and for each calendar month.

    Reads the stored summaries only.  ``median_eur_approx`` is null for a period without amounts.
    """
    ends = [F.array(*[F.struct(F.lit(f"{n} days").alias("period"), F.date_add("day", i).alias("period_end")) for i in range(n)])
            for n in lengths]
    month = F.array(F.struct(F.lit("month").alias("period"), F.last_day("day").alias("period_end")))
    spread = summaries.select("*", F.explode(F.concat(*ends, month)).alias("p")).select("p.*", "customers", "amounts", "n_amounts")
    days = summaries.select(F.col("day").alias("period_end"), F.lit(True).alias("open"))
    wanted = spread.join(days, "period_end", "left").where("open OR period = 'month'")
    merged = wanted.groupBy("period", "period_end").agg(
        F.hll_union_agg("customers").alias("customers"), F.sum("n_amounts").alias("n"),
        F.kll_merge_agg_double(F.when(F.col("n_amounts") > 0, F.col("amounts"))).alias("amounts"))
    median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select("period", "period_end", F.hll_sketch_estimate("customers").alias("customers_approx"),
                         median.alias("median_eur_approx"))
