"""Row-level audits: rejected rows with reasons, orphans, conflicting copies and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import fill_missing_code, parse_timestamp_ntz, round2
from clientele.operators.cleaning import valid_transaction
from clientele.settings import CUSTOMER_FILE_ORDER, DEFAULT, TRANSACTION_FILE_ORDER, Settings


def _first_flag(df: DataFrame, key: str, order) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w))


def txn_quarantine(raw_txn: DataFrame, copies: DataFrame) -> DataFrame:
    """Every raw transaction row that does not become a final row, with the first reason.

    Reasons in order: missing_transaction_id, missing_customer_id,
    missing_amount, non_positive_amount, duplicate (an earlier valid row has
    the id), orphan (the kept row's customer is not a cleaned customer).

    ``copies`` holds the valid rows with ``_pos``, their place among the copies of their id, and the
    customer's ``_country``, null when the customer is not a cleaned customer.
    """
    valid_reason = F.when(F.col("_pos") > 1, "duplicate").when(F.col("_country").isNull(), "orphan")
    rejected_valid = copies.withColumn("reason", valid_reason).where(F.col("reason").isNotNull())
    invalid = raw_txn.where(~F.coalesce(valid_transaction(), F.lit(False))).withColumn(
        "reason",
        F.when(F.col("transaction_id").isNull(), "missing_transaction_id")
        .when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(F.col("amount").isNull(), "missing_amount")
        .otherwise("non_positive_amount"))
    cols = ["source_file", "line_no", "ingested_at", "transaction_id", "customer_id", "reason"]
    return rejected_valid.select(*cols).unionByName(invalid.select(*cols))


def customer_quarantine(raw_customers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every raw customer row that is not the kept row, with the first reason."""
    norm = raw_customers.withColumn("_country", F.upper("country"))
    ok = F.col("customer_id").isNotNull() & F.col("_country").isin(*settings.valid_countries)
    valid = _first_flag(norm.where(ok), "customer_id", list(CUSTOMER_FILE_ORDER))
    dups = valid.where(F.col("_pos") > 1).withColumn("reason", F.lit("duplicate"))
    invalid = norm.where(~F.coalesce(ok, F.lit(False))).withColumn(
        "reason", F.when(F.col("customer_id").isNull(), "missing_customer_id").otherwise("invalid_country"))
    cols = ["source_file", "line_no", "customer_id", "country", "reason"]
    return dups.select(*cols).unionByName(invalid.select(*cols))


def orphan_transaction_list(inferred_txn: DataFrame, customers: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Cleaned transactions whose customer is not a cleaned customer; known_customer tells a
    rejected customer (present in the raw export) from an unknown one."""
    orphans = inferred_txn.join(customers.select("customer_id"), "customer_id", "left_anti")
    seen = raw_customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (orphans.join(seen.withColumn("_seen", F.lit(True)), "customer_id", "left")
            .select("transaction_id", "customer_id", "amount", "currency",
                    F.coalesce(F.col("_seen"), F.lit(False)).alias("known_customer")))


def conflicting_transaction_copies(raw_txn: DataFrame) -> DataFrame:
    """Transaction ids whose raw rows carry at least two different contents."""
    content = F.struct("customer_id", "amount", "currency", "timestamp", "category")
    order = F.struct(*TRANSACTION_FILE_ORDER)
    agg = raw_txn.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("versions"),
        F.min_by("source_file", order).alias("first_file"),
        F.max_by("source_file", order).alias("last_file"),
    )
    return agg.where(F.col("versions") >= 2)


def late_arrival_profile(raw_txn: DataFrame) -> DataFrame:
    """Rows per whole day of delay from event time to landing (parseable timestamps only)."""
    ts = parse_timestamp_ntz(F.col("timestamp"))
    rows = raw_txn.select(F.timestamp_diff("DAY", ts, F.col("ingested_at")).alias("days_late")).where(
        F.col("days_late").isNotNull())
    return rows.groupBy("days_late").agg(F.count(F.lit(1)).alias("rows"))


def inactive_customers(customers: DataFrame, final_txn: DataFrame, raw_txn: DataFrame) -> DataFrame:
    """Cleaned customers without a surviving transaction and their rejected raw rows."""
    inactive = customers.join(final_txn.select("customer_id"), "customer_id", "left_anti")
    raw_counts = raw_txn.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return inactive.join(raw_counts, "customer_id", "left").select(
        "customer_id", "country", "signup_date", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("raw_transactions"))


def refunds_by_customer(raw_txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Refund rows (negative amounts, first copy per id) per customer and currency."""
    refunds = raw_txn.where(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull()
                            & (F.col("amount") < 0))
    first = _first_flag(refunds, "transaction_id", list(TRANSACTION_FILE_ORDER)).where(F.col("_pos") == 1)
    first = first.withColumn("currency", fill_missing_code(F.col("currency"), upper=True))
    agg = first.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("refunds"), round2(F.sum(-F.col("amount"))).alias("refund_amount"))
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    return agg.join(known, "customer_id", "left").select(
        "customer_id", "currency", "refunds", "refund_amount",
        F.coalesce(F.col("_known"), F.lit(False)).alias("valid_customer"))


def shared_email_groups(customers: DataFrame) -> DataFrame:
    """Emails held by at least two cleaned customers, with the sorted customer ids."""
    return (customers.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))
