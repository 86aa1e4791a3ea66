"""Per-customer recency, frequency, monetary and interval features.

All features come from one aggregation on customer_id, which Spark
partially aggregates before the shuffle, so the walk-in account with a tenth
of all rows does not overload one task.  Only the inter-event gaps need
order; they come from the skew-safe ``with_previous``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions import cents, from_cents, round2
from clientele.functions.money import _finite
from clientele.operators.sequences import with_previous
from clientele.schemas import FEATURE_COLUMNS, RFM_COLUMNS
from clientele.settings import DEFAULT, Settings


def gap_days(prev: Column, cur: Column) -> Column:
    """Whole 24-hour periods from ``prev`` to ``cur``, truncated."""
    return F.timestamp_diff("DAY", prev, cur)


def with_gaps(final_txn: DataFrame) -> DataFrame:
    """Adds ``gap_days`` to every final transaction: null on a customer's first timed row
    and on rows without a timestamp, which sort first and do not break the sequence.

    Which of several rows of one moment comes first is left open; the customer's gaps are the same either way."""
    prev = with_previous(final_txn, "customer_id", ["timestamp"], "timestamp", "_prev_ts")
    return prev.withColumn("gap_days", gap_days(F.col("_prev_ts"), F.col("timestamp"))).drop("_prev_ts")


def interevent_gaps(final_txn: DataFrame) -> DataFrame:
    """One row per timed final transaction with the whole days since the customer's previous one."""
    timed = final_txn.where(F.col("timestamp").isNotNull())
    prev = with_previous(timed, "customer_id", ["timestamp", "transaction_id"], "timestamp", "_prev_ts")
    return prev.select("transaction_id", "customer_id", "timestamp",
                       gap_days(F.col("_prev_ts"), F.col("timestamp")).alias("gap_days"))


def reference_date_of(final_txn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row with ``_ref``: the configured date, or the date of the latest transaction."""
    if settings.reference_date is not None:
        return final_txn.sparkSession.range(1).select(F.lit(settings.reference_date).alias("_ref"))
    return final_txn.agg(F.to_date(F.max("timestamp")).alias("_ref"))


def _monetary(settings: Settings) -> list[Column]:
    eur = F.col("amount_in_eur")
    return [
        F.sum(cents(eur)).alias("_cents"),
        F.count(eur).alias("_n_eur"),
        F.count_if(eur.isNotNull() & ~_finite(eur)).alias("_nonfinite"),
        F.sum(eur).alias("_sum_f"),
        F.avg(eur).alias("_avg_f"),
        F.stddev_samp(eur).alias("_std_f"),
        F.min(eur).alias("min_transaction_amount"),
        F.max(eur).alias("max_transaction_amount"),
    ]


def _finish_monetary(settings: Settings) -> dict[str, Column]:
    exact = F.col("_nonfinite") == 0
    rnd = F.rint if settings.half_even else F.round
    total = F.when(exact, from_cents(F.col("_cents"))).otherwise(round2(F.col("_sum_f"), settings.half_even))
    mean = F.when(
        exact & (F.col("_n_eur") > 0),
        rnd(F.col("_cents").cast("double") / F.col("_n_eur")) / F.lit(100.0),
    ).otherwise(round2(F.col("_avg_f"), settings.half_even))
    return {
        "total_spend": F.coalesce(total, F.lit(0.0)),
        "avg_transaction_amount": mean,
        "std_transaction_amount": round2(F.col("_std_f"), settings.half_even),
    }


def _activity() -> list[Column]:
    return [F.count(F.lit(1)).alias("transaction_count"), F.min("timestamp").alias("first_transaction_date"),
            F.max("timestamp").alias("last_transaction_date")]


def customer_totals(final_txn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Spend, count and recency per customer: one aggregation without any ordered work."""
    totals = final_txn.groupBy("customer_id").agg(*_monetary(settings), *_activity()).withColumns(_finish_monetary(settings))
    return add_recency(totals, final_txn, settings).select(
        "customer_id", "total_spend", "transaction_count", "days_since_last_transaction")


def customer_aggregates(final_txn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per customer with every feature that does not need the reference date."""
    gapped = with_gaps(final_txn)
    agg = gapped.groupBy("customer_id").agg(
        *_monetary(settings),
        *_activity(),
        F.avg("gap_days").alias("mean_interevent_days"),
        F.stddev_samp("gap_days").alias("std_interevent_days"),
        F.mode("category", deterministic=True).alias("preferred_category"),
        F.mode("currency", deterministic=True).alias("preferred_currency"),
    )
    finished = agg.withColumns(_finish_monetary(settings))
    return finished.drop("_cents", "_n_eur", "_nonfinite", "_sum_f", "_avg_f", "_std_f")


def add_recency(per_customer: DataFrame, final_txn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Calendar-day recency to the reference date and tenure from first to last activity."""
    ref = reference_date_of(final_txn, settings)
    with_ref = per_customer.crossJoin(F.broadcast(ref))
    return with_ref.withColumns({
        "days_since_last_transaction":
            F.datediff(F.col("_ref"), F.to_date("last_transaction_date")).cast("long"),
        "customer_tenure_days":
            F.datediff(F.to_date("last_transaction_date"), F.to_date("first_transaction_date")).cast("long"),
    }).drop("_ref")


def customer_rfm(final_txn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The 15 recency, frequency, monetary, interval and preference columns per customer."""
    return add_recency(customer_aggregates(final_txn, settings), final_txn, settings).select(*RFM_COLUMNS)


def enrich_with_customers(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds email, country and signup date; customers without transactions never appear."""
    attrs = customers.select("customer_id", "email", "country", "signup_date")
    return features.join(attrs, "customer_id", "left")


def feature_table(rfm_with_flags: DataFrame, customers: DataFrame) -> DataFrame:
    """The 22-column feature table in its published column order."""
    return enrich_with_customers(rfm_with_flags, customers).select(*FEATURE_COLUMNS)


COMPARED = ("total_spend", "transaction_count", "is_high_value", "is_churning")


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers of ``after`` who are missing from ``before`` ("new") or differ in a COMPARED column ("changed")."""
    old = before.select("customer_id", F.lit(True).alias("known"), *[F.col(c).alias(f"{c}_before") for c in COMPARED])
    both = after.select("customer_id", *[F.col(c).alias(f"{c}_after") for c in COMPARED]).join(old, "customer_id", "left")
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in COMPARED]
    return (both.where(F.col("known").isNull() | ~(same[0] & same[1] & same[2] & same[3]))
            .select("customer_id", F.when(F.col("known"), "changed").otherwise("new").alias("change"),
                    *[f"{c}_{when}" for c in COMPARED for when in ("before", "after")]))
