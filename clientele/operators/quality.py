"""Data-quality reports.  None of them rejects data; they only measure.

Each report is one aggregation pass (global aggregates are partially
aggregated per partition, so they shuffle a row per partition).  Exact
medians use the bracketed order statistics of ``ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import is_bad_text, parse_date, parse_timestamp_ntz, round_to
from clientele.operators.cleaning import normalize_customers
from clientele.operators.ranking import median, medians
from clientele.settings import MISSING


def distinct_with_null(c: Column) -> Column:
    """Number of distinct values, null counting as one value."""
    return F.count_distinct(c) + F.when(F.count_if(c.isNull()) > 0, 1).otherwise(0)


def duplicate_count(c: Column) -> Column:
    """Rows minus distinct values (null counting as one value)."""
    return F.count(F.lit(1)) - distinct_with_null(c)


def _audit(raw: DataFrame, clean: DataFrame, key: str) -> DataFrame:
    raw_side = raw.agg(F.count(F.lit(1)).alias("raw_rows"), duplicate_count(F.col(key)).alias("duplicate_ids"))
    clean_side = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
    both = raw_side.crossJoin(clean_side)
    removed = F.col("raw_rows") - F.col("clean_rows")
    pct = F.when(F.col("raw_rows") > 0, round_to(F.lit(100.0) * removed / F.col("raw_rows"), 1))
    return both.select("raw_rows", "duplicate_ids", "clean_rows", removed.alias("removed_rows"),
                       pct.alias("removed_pct"))


def customer_audit(raw_customers: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Duplicate customer ids in the raw rows and how many rows cleaning removed."""
    return _audit(raw_customers, clean_customers, "customer_id")


def transaction_audit(raw_txn: DataFrame, clean_txn: DataFrame) -> DataFrame:
    """Duplicate transaction ids in the raw rows and how many rows cleaning removed."""
    return _audit(raw_txn, clean_txn, "transaction_id")


def customer_profile(clean_customers: DataFrame) -> DataFrame:
    """Size, sorted countries, signup range, missing and shared emails of the cleaned customers."""
    return clean_customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.min("signup_date").alias("signup_min"),
        F.max("signup_date").alias("signup_max"),
        F.count_if(F.col("email").isNull()).alias("null_emails"),
        duplicate_count(F.col("email")).alias("duplicate_emails"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per exact value of ``col`` (column ``len``)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("len"))


def country_distribution(clean_customers: DataFrame) -> DataFrame:
    return value_counts(clean_customers, "country")


def _txn_profile(df: DataFrame, stage: str) -> DataFrame:
    # Counted apart: next to other aggregates, a distinct count carries all their buffers along for each customer.
    customers = df.select("customer_id").where("customer_id IS NOT NULL").distinct()
    profile = df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sort_array(F.collect_set("currency")).alias("currencies"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min("timestamp").alias("timestamp_min"),
        F.max("timestamp").alias("timestamp_max"),
        F.count_if(F.col("currency") == F.lit(MISSING)).alias("na_currency_count"),
        F.count_if(F.col("category") == F.lit(MISSING)).alias("na_category_count"),
    )
    return profile.crossJoin(customers.agg(F.count(F.lit(1)).alias("unique_customers"))).select(
        "stage", "total_transactions", "unique_customers", "currencies", "categories", "timestamp_min", "timestamp_max",
        "na_currency_count", "na_category_count")


def transaction_profile(clean_txn: DataFrame, inferred_txn: DataFrame) -> DataFrame:
    """The transaction profile before and after currency inference (orphans still included)."""
    return _txn_profile(clean_txn, "before_inference").unionByName(_txn_profile(inferred_txn, "after_inference"))


def currency_distribution(clean_txn: DataFrame, inferred_txn: DataFrame) -> DataFrame:
    before = value_counts(clean_txn, "currency").select(F.lit("before_inference").alias("stage"), "currency", "len")
    after = value_counts(inferred_txn, "currency").select(F.lit("after_inference").alias("stage"), "currency", "len")
    return before.unionByName(after)


def category_distribution(clean_txn: DataFrame) -> DataFrame:
    return value_counts(clean_txn, "category")


def amount_stats(clean_txn: DataFrame, col: str = "amount") -> DataFrame:
    """Min, max, mean and exact median of the unconverted amounts, to 2 places."""
    spark = clean_txn.sparkSession
    vals = clean_txn.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"),
                     F.avg("v").alias("mean")).first()
    med = median(vals, "v", stats["n"]) if stats["n"] else None
    row = spark.createDataFrame([(stats["mn"], stats["mx"], stats["mean"], med)],
                                "mn double, mx double, mean double, med double")
    return row.select(*[round_to(F.col(c), 2).alias(a) for c, a in
                        [("mn", "amount_min"), ("mx", "amount_max"), ("mean", "amount_mean"), ("med", "amount_median")]])


def inference_audit(clean_txn: DataFrame, inferred_txn: DataFrame) -> DataFrame:
    before = clean_txn.agg(F.count_if(F.col("currency") == F.lit(MISSING)).alias("na_before"))
    after = inferred_txn.agg(F.count_if(F.col("currency") == F.lit(MISSING)).alias("na_after"))
    return before.crossJoin(after).withColumn("inferred", F.col("na_before") - F.col("na_after"))


def orphan_audit(inferred_txn: DataFrame, clean_customers: DataFrame, raw_txn: DataFrame,
                 final_txn: DataFrame) -> DataFrame:
    """True orphans next to all rows removed (raw rows minus final rows)."""
    orphans = inferred_txn.join(clean_customers.select("customer_id"), "customer_id", "left_anti")
    return removal_audit(orphans, raw_txn, final_txn)


def removal_audit(orphans: DataFrame, raw_txn: DataFrame, final_txn: DataFrame) -> DataFrame:
    """The counts of ``orphan_audit`` where the orphans are already known."""
    o = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
    f = final_txn.agg(F.count(F.lit(1)).alias("final_rows"))
    r = raw_txn.agg(F.count(F.lit(1)).alias("_raw"))
    return o.crossJoin(f).crossJoin(r).select(
        "orphan_rows", "final_rows", (F.col("_raw") - F.col("final_rows")).alias("total_removed"))


def feature_summary(features: DataFrame) -> DataFrame:
    """Flag counts and spend, frequency and recency statistics of the feature table."""
    spark: SparkSession = features.sparkSession
    s = features.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("is_high_value")).alias("high_value_customers"),
        F.count_if(F.col("is_churning")).alias("churning_customers"),
        F.count_if(F.col("is_churning_2")).alias("churning_customers_z"),
        F.count_if(F.col("has_single_transaction")).alias("single_transaction_customers"),
        F.min("total_spend").alias("spend_min"), F.max("total_spend").alias("spend_max"),
        F.avg("total_spend").alias("spend_mean"),
        F.min("transaction_count").alias("count_min"), F.max("transaction_count").alias("count_max"),
        F.avg("transaction_count").alias("count_mean"),
        F.avg("days_since_last_transaction").alias("avg_days_since_last"),
    ).first()
    n = s["total_customers"]
    mids = medians(features, ["total_spend", "transaction_count"], {"total_spend": n, "transaction_count": n})
    spend_median, count_median = mids["total_spend"], mids["transaction_count"]
    row = spark.createDataFrame(
        [(s["total_customers"], s["high_value_customers"], s["churning_customers"], s["churning_customers_z"],
          s["single_transaction_customers"], s["spend_min"], s["spend_max"], s["spend_mean"], spend_median,
          s["count_min"], s["count_max"], s["count_mean"], count_median, s["avg_days_since_last"])],
        "total_customers bigint, high_value_customers bigint, churning_customers bigint, "
        "churning_customers_z bigint, single_transaction_customers bigint, spend_min double, spend_max double, "
        "spend_mean double, spend_median double, count_min bigint, count_max bigint, count_mean double, "
        "count_median double, avg_days_since_last double")
    return row.withColumns({
        "spend_min": round_to(F.col("spend_min"), 2), "spend_max": round_to(F.col("spend_max"), 2),
        "spend_mean": round_to(F.col("spend_mean"), 2), "spend_median": round_to(F.col("spend_median"), 2),
        "count_mean": round_to(F.col("count_mean"), 2),
        "avg_days_since_last": round_to(F.col("avg_days_since_last"), 1),
    })


# ------------------------------------------------------------ strict parsing

def strict_parse_check(raw_customers: DataFrame, raw_txn: DataFrame) -> DataFrame:
    """Counts of present date and timestamp texts that do not parse, over the whole raw tables."""
    sd, ts = F.col("signup_date"), F.col("timestamp")
    c = raw_customers.agg(F.count_if(is_bad_text(sd, parse_date(sd))).alias("bad_values")).select(
        F.lit("customer_master").alias("table_name"), F.lit("signup_date").alias("column_name"), "bad_values")
    t = raw_txn.agg(F.count_if(is_bad_text(ts, parse_timestamp_ntz(ts))).alias("bad_values")).select(
        F.lit("txn_log").alias("table_name"), F.lit("timestamp").alias("column_name"), "bad_values")
    return c.unionByName(t).withColumn("strict_fails", F.col("bad_values") > 0)


class StrictParseError(ValueError):
    """Raised by a strict run when some date or timestamp text does not parse."""


def enforce_strict(raw_customers: DataFrame, raw_txn: DataFrame) -> None:
    bad = [r for r in strict_parse_check(raw_customers, raw_txn).collect() if r["strict_fails"]]
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']}: {r['bad_values']}" for r in bad)
        raise StrictParseError(f"unparsable values ({detail}); rerun with strict_parsing=False to keep them as null")


# -------------------------------------------------------------- scorecard

def quality_scorecard(raw_customers: DataFrame, raw_txn: DataFrame, clean_customers: DataFrame,
                      settings=None) -> DataFrame:
    """Rows failing each data-quality check of the raw customer and transaction tables."""
    from clientele.settings import DEFAULT
    settings = settings or DEFAULT
    norm = normalize_customers(raw_customers.withColumnRenamed("signup_date", "_sd_text")
                               .withColumn("signup_date", F.col("_sd_text")))
    cid = F.col("customer_id")
    repeated_c = raw_customers.where(cid.isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_k"))
    cust = norm.join(repeated_c.where("_k > 1").select("customer_id", F.lit(True).alias("_rep")), "customer_id", "left")
    c_checks = {
        "missing_customer_id": cid.isNull(),
        "invalid_country": ~F.coalesce(F.col("country").isin(*settings.valid_countries), F.lit(False)),
        "bad_signup_date": is_bad_text(F.col("_sd_text"), F.col("signup_date")),
        "missing_email": F.col("email").isNull(),
        "repeated_customer_id": F.coalesce(F.col("_rep"), F.lit(False)),
    }
    cur = F.col("currency")
    up = F.upper(cur)
    tid = F.col("transaction_id")
    repeated_t = raw_txn.where(tid.isNotNull()).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_k"))
    known = clean_customers.select("customer_id", F.lit(True).alias("_known"))
    txn = (raw_txn.join(repeated_t.where("_k > 1").select("transaction_id", F.lit(True).alias("_rep")),
                        "transaction_id", "left")
           .join(known, "customer_id", "left"))
    missing_cur = cur.isNull() | (cur == F.lit("")) | (up == F.lit(MISSING))
    t_checks = {
        "missing_transaction_id": tid.isNull(),
        "missing_customer_id": F.col("customer_id").isNull(),
        "missing_amount": F.col("amount").isNull(),
        "non_positive_amount": F.col("amount") <= 0,
        "missing_timestamp": F.col("timestamp").isNull(),
        "bad_timestamp": is_bad_text(F.col("timestamp"), parse_timestamp_ntz(F.col("timestamp"))),
        "missing_currency": missing_cur,
        "unknown_currency": ~missing_cur & ~up.isin(*settings.eur_rates.keys()),
        "repeated_transaction_id": F.coalesce(F.col("_rep"), F.lit(False)),
        "orphan_customer_id": F.col("customer_id").isNotNull() & F.col("_known").isNull(),
    }
    return _long_form("customer_master", cust, c_checks).unionByName(_long_form("txn_log", txn, t_checks))


def _long_form(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return wide.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {pairs}) AS (check_name, failing_rows)",
                           "total_rows")
