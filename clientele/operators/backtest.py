"""How well the churn flags, set at past dates, foretold that a customer would stay away.

Two purchases of one day are less than 24 hours apart, so the gaps between purchases follow from the first and last
time of each day on which a customer bought.  One ordered pass over these days (a few hundred for each customer, the largest
account included) carries the running sums of gaps and of their squares.  The state of a customer at any past date is then the row of its
last day before that date, and the next row's day tells how long it stayed away.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.features import gap_days
from clientele.settings import DEFAULT, Settings

CUTOFFS = (date(2023, 6, 30), date(2023, 12, 31), date(2024, 6, 30))
RULES = ("is_churning", "is_churning_2")


def _states(final_txn: DataFrame) -> DataFrame:
    """Per customer and day with purchases: the gap statistics up to that day, and the next such day."""
    days = final_txn.where(F.col("timestamp").isNotNull()).groupBy("customer_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    order = Window.partitionBy("customer_id").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gapped = days.withColumns({"gap": gap_days(F.lag("last").over(order), F.col("first")), "next_day": F.lead("day").over(order)})
    sums = gapped.select("customer_id", "day", "next_day", (F.sum("n").over(so_far) - 1).alias("gaps"),
                         F.coalesce(F.sum("gap").over(so_far), F.lit(0)).alias("total"),
                         F.coalesce(F.sum(F.col("gap") * F.col("gap")).over(so_far), F.lit(0)).alias("squares"))
    spread = F.expr("try_divide(gaps * squares - total * total, gaps * (gaps - 1))")
    return sums.select("customer_id", "day", "next_day", F.expr("try_divide(total, gaps)").alias("mean"), F.sqrt(spread).alias("deviation"))


def churn_rule_backtest(final_txn: DataFrame, cutoffs: Sequence[date] = CUTOFFS, settings: Settings = DEFAULT, horizon: int = 90) -> DataFrame:
    """Precision and recall of both churn flags at each of ``cutoffs``.

    A customer stayed away if it bought nothing in the ``horizon`` days after the cutoff.  Two rows for each cutoff (one a rule), also
    if no customer had bought by then.  ``customers`` are those for whom the flag can be told; all other columns count only them.
    """
    spark = final_txn.sparkSession
    reached = F.filter(F.array(*map(F.lit, cutoffs)), lambda c: (c >= F.col("day")) & (F.col("next_day").isNull() | (c < F.col("next_day"))))
    at = _states(final_txn).withColumn("cutoff", F.explode(reached))
    quiet = F.datediff("cutoff", "day")
    away = F.coalesce(F.col("next_day") > F.date_add("cutoff", horizon), F.lit(True))
    flags = F.array(F.struct(F.lit(RULES[0]).alias("rule"), (quiet >= settings.churn_days).alias("flag")),
                    F.struct(F.lit(RULES[1]).alias("rule"), (quiet > F.col("mean") + settings.churn_z * F.col("deviation")).alias("flag")))
    told = at.select("cutoff", away.alias("away"), F.explode(flags).alias("f")).select("cutoff", "away", "f.*").where("flag IS NOT NULL")
    counts = told.groupBy("cutoff", "rule").agg(
        F.count("*").alias("customers"), F.count_if("flag").alias("flagged"), F.count_if("away").alias("stayed_away"),
        F.count_if(F.col("flag") & F.col("away")).alias("flagged_stayed_away"))
    every = spark.createDataFrame([(c, r) for c in cutoffs for r in RULES], "cutoff date, rule string")
    return every.join(counts, ["cutoff", "rule"], "left").fillna(0).withColumns({
        "precision": F.expr("try_divide(flagged_stayed_away, flagged)"), "recall": F.expr("try_divide(flagged_stayed_away, stayed_away)")})
