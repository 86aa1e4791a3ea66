"""Features kept current as transactions arrive, without reading old transactions again.

Next to its final transactions each batch stores what they add to its customers, in two small tables::

    days      per customer and calendar day: counts, sums, extremes, first and last time
    values    per customer: how often each category and each currency occurs

Both add up over batches.  They are all that features need: two purchases of one day are less than 24 hours
apart, so every gap of a day or more lies between the last purchase of one day and the first of the next.  A late row thus
mends the gaps around it by changing one day, and even an account with a tenth of all rows has few days.

After a batch, only its customers are worked out anew, from the parts (``bucket``) of these tables that
hold them.  The reference date and the spend threshold move for everyone, so recency and flags are then set for all customers,
from one stored row each (``totals``).  Everything becomes visible with the batch's commit marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.functions import cents
from clientele.functions.money import _finite
from clientele.operators.features import _finish_monetary, add_recency, feature_table, gap_days
from clientele.operators.flags import add_flags, spend_threshold
from clientele.plans.incremental import load_period, open_periods
from clientele.schemas import FEATURES
from clientele.settings import LENIENT, Settings
from clientele.sources.batch_store import BatchStore

BUCKETS = 64
_SUMS = ("n", "n_eur", "nonfinite", "cents", "squares", "sum_eur")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _days(final_txn: DataFrame) -> DataFrame:
    eur, whole = F.col("amount_in_eur"), cents(F.col("amount_in_eur")).cast("decimal(19,0)")
    return final_txn.groupBy("customer_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.count(eur).alias("n_eur"), F.count_if(eur.isNotNull() & ~_finite(eur)).alias("nonfinite"),
        F.sum(cents(eur)).alias("cents"), F.sum(whole * whole).cast("decimal(38,0)").alias("squares"), F.sum(eur).alias("sum_eur"),
        F.min(eur).alias("low"), F.max(eur).alias("high"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
    ).withColumn("bucket", _bucket())


def _values(final_txn: DataFrame) -> DataFrame:
    pair = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("category", "currency")]))
    return (final_txn.select("customer_id", pair.alias("v")).groupBy("customer_id", "v.kind", "v.value")
            .agg(F.count("*").alias("n")).withColumn("bucket", _bucket()))


def customer_totals_of(days: DataFrame, values: DataFrame, settings: Settings) -> DataFrame:
    """The features of ``customer_aggregates``, from the stored days and values of the same customers."""
    merged = days.groupBy("customer_id", "day").agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("customer_id").orderBy("day"))
    gap, timed = gap_days(before, F.col("first")), F.coalesce(F.sum(F.when(F.col("day").isNotNull(), F.col("n"))), F.lit(0))
    total = merged.withColumn("gap", gap).groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.min("low").alias("min_transaction_amount"), F.max("high").alias("max_transaction_amount"),
        F.min("first").alias("first_transaction_date"), F.max("last").alias("last_transaction_date"),
        (timed - 1).alias("gaps"), F.coalesce(F.sum("gap"), F.lit(0)).alias("gap_sum"),
        F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).alias("gap_squares"))

    def deviation(n: str, sums: str, squares: str) -> Column:
        exact = F.expr(f"{n} * cast({squares} AS decimal(38, 0)) - cast({sums} AS decimal(19, 0)) * {sums}").cast("double")
        return F.when(F.col(n) > 1, F.sqrt(exact / F.col(n) / (F.col(n) - 1)))

    rounded = total.select(
        "*", F.col("cents").alias("_cents"), F.col("n_eur").alias("_n_eur"), F.col("nonfinite").alias("_nonfinite"),
        F.col("sum_eur").alias("_sum_f"), F.expr("try_divide(sum_eur, n_eur)").alias("_avg_f"),
        F.when(F.col("nonfinite") > 0, F.lit(float("nan"))).otherwise(deviation("n_eur", "cents", "squares") / 100).alias("_std_f"),
    ).withColumns(_finish_monetary(settings))
    often = values.groupBy("customer_id", "kind", "value").agg(F.sum("n").alias("n"))
    preferred = often.groupBy("customer_id").agg(*[
        F.min_by("value", F.when(F.col("kind") == kind, F.struct(-F.col("n"), F.col("value")))).alias(f"preferred_{kind}")
        for kind in ("category", "currency")])
    return rounded.join(preferred, "customer_id").select(
        "customer_id", "total_spend", "avg_transaction_amount", "std_transaction_amount", "min_transaction_amount", "max_transaction_amount",
        F.col("n").alias("transaction_count"), "first_transaction_date", "last_transaction_date",
        F.when(F.col("gaps") > 0, F.col("gap_sum") / F.col("gaps")).alias("mean_interevent_days"),
        deviation("gaps", "gap_sum", "gap_squares").alias("std_interevent_days"), "preferred_category", "preferred_currency")


def refresh(store: BatchStore, batch: int, attempt: str, rows: DataFrame, customers: DataFrame, settings: Settings = LENIENT) -> None:
    """Writes the state and the feature table as they stand with the batch's final transactions ``rows``."""
    touched = rows.select("customer_id").distinct()
    buckets = [r["bucket"] for r in touched.select(_bucket()).distinct().collect()]  # BUCKETS at most
    parts = []
    for table, build in (("days", _days), ("values", _values)):
        new = store.write(build(rows), table, batch, attempt, by="bucket")
        both = store.read(table, new.schema).where(F.col("bucket").isin(buckets)).unionByName(new)
        parts.append(both.join(touched, "customer_id", "left_semi"))
    totals, old = customer_totals_of(*parts, settings), store.read("totals", newest=True)
    if old is not None:
        totals = old.join(touched, "customer_id", "left_anti").unionByName(totals)
    totals = store.write(totals, "totals", batch, attempt)
    dated = add_recency(totals, totals.select(F.col("last_transaction_date").alias("timestamp")), settings)
    flagged = add_flags(dated, spend_threshold(totals, settings).first()["threshold"], settings)
    store.write(feature_table(flagged, customers), "features", batch, attempt)


def read_features(spark: SparkSession, target: str) -> DataFrame:
    """The feature table after the newest committed batch."""
    return BatchStore(spark, target).read("features", FEATURES, newest=True)


def keep_features_current(raw_txn: DataFrame, customers: DataFrame, target: str, batch_days: int = 30,
                          settings: Settings = LENIENT) -> DataFrame:
    """Loads every landing file not yet merged, period by period, and returns the feature table.

    After each batch it equals a feature job over all transactions merged so far.  Files that were merged before
    are skipped, so a repeated delivery changes nothing.
    """
    for first, last in open_periods(raw_txn, target, batch_days):
        load_period(raw_txn, customers, target, first, last, settings,
                    then=lambda store, batch, attempt, rows: refresh(store, batch, attempt, rows, customers, settings))
    return read_features(raw_txn.sparkSession, target)
