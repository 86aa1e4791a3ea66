"""Analyses over the final transactions and the per-customer features.

Sums of euro amounts are taken in whole cents (see ``functions.money``).
Grouped work relies on partial aggregation; ordered per-customer work goes
through the skew-safe operators of ``sequences``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import cents, from_cents, lookup
from clientele.functions.money import sum_eur
from clientele.operators.ranking import order_statistics, order_statistics_of
from clientele.operators.sequences import with_previous, with_running_totals
from clientele.settings import DEFAULT, Settings


def _timed(final_txn: DataFrame) -> DataFrame:
    return final_txn.where(F.col("timestamp").isNotNull())


# ------------------------------------------------------------ time rollups

def daily_active_customers(final_txn: DataFrame) -> DataFrame:
    """Customers, transactions and euro spend per calendar day."""
    return _timed(final_txn).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("transactions"),
        sum_eur(F.col("amount_in_eur")).alias("spend_eur"),
    )


def approx_daily_distinct_customers(final_txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per day estimated with a HyperLogLog++ sketch."""
    return _timed(final_txn).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx"))


def monthly_spend_rollup(with_country: DataFrame) -> DataFrame:
    """Spend, transactions and customers per (country, month), per country and overall."""
    rows = _timed(with_country).withColumn("month", F.trunc(F.to_date("timestamp"), "month"))
    agg = rows.rollup("country", "month").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        sum_eur(F.col("amount_in_eur")).alias("spend_eur"),
    )
    level = F.when(F.col("_g") == 0, "country_month").when(F.col("_g") == 1, "country").otherwise("all")
    return agg.select(level.alias("level"), "country", "month", "transactions", "customers", "spend_eur")


QUARTERS = [(y, q) for y in (2023, 2024) for q in (1, 2, 3, 4)]


def quarterly_spend_pivot(final_txn: DataFrame, quarters: Sequence[tuple[int, int]] = QUARTERS) -> DataFrame:
    """One row per customer with a timed transaction and its euro spend per calendar quarter."""
    rows = _timed(final_txn).withColumns({
        "_y": F.year("timestamp"), "_q": F.quarter("timestamp"), "_c": cents(F.col("amount_in_eur"))})
    aggs = [
        F.coalesce(from_cents(F.sum(F.when((F.col("_y") == y) & (F.col("_q") == q), F.col("_c")))), F.lit(0.0))
        .alias(f"spend_{y}q{q}")
        for y, q in quarters
    ]
    return rows.groupBy("customer_id").agg(*aggs)


def category_trend_yoy(final_txn: DataFrame, years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Euro spend per category in one year against the year before."""
    a, b = years
    rows = _timed(final_txn).withColumn("_y", F.year("timestamp")).where(F.col("_y").isin(a, b))
    agg = rows.groupBy("category").agg(
        sum_eur(F.when(F.col("_y") == a, F.col("amount_in_eur"))).alias(f"spend_{a}"),
        sum_eur(F.when(F.col("_y") == b, F.col("amount_in_eur"))).alias(f"spend_{b}"),
    )
    growth = F.when(F.col(f"spend_{a}") != 0, F.col(f"spend_{b}") / F.col(f"spend_{a}") - 1)
    return agg.withColumn("growth", growth)


def cohort_retention(final_txn: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    active = _timed(final_txn).select("customer_id", F.trunc(F.to_date("timestamp"), "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", months.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def signup_to_first_purchase(final_txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Calendar days from signup to the first surviving timed purchase."""
    first = _timed(final_txn).groupBy("customer_id").agg(F.min("timestamp").alias("first_purchase"))
    known = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    return known.join(first, "customer_id").select(
        "customer_id", "signup_date", "first_purchase",
        F.datediff(F.to_date("first_purchase"), F.col("signup_date")).cast("long").alias("days_to_first"))


# ---------------------------------------------------------- ordered sequences

def running_spend(final_txn: DataFrame) -> DataFrame:
    """Cumulative count and euro spend of each customer after every timed transaction."""
    rows = _timed(final_txn)
    ran = with_running_totals(rows, "customer_id", ["timestamp", "transaction_id"],
                              {"running_count": F.lit(1).cast("long"), "_cents": cents(F.col("amount_in_eur"))})
    return ran.select("transaction_id", "customer_id", "timestamp", "running_count",
                      from_cents(F.col("_cents")).alias("running_spend_eur"))


def rolling_spend(final_txn: DataFrame, hours: int = 720) -> DataFrame:
    """Count and euro spend of the customer's timed rows in (t - hours, t] for every timed row.

    Each window is the difference of two running totals: up to t (ties
    included) and up to t - hours.  The second is read at a probe row placed
    at t - hours and sorted after the data rows of that instant.
    """
    rows = _timed(final_txn).select("transaction_id", "customer_id", "timestamp",
                                    cents(F.col("amount_in_eur")).alias("_c"))
    data = rows.select("transaction_id", "customer_id", F.col("timestamp").alias("_t"), F.lit(0).alias("_role"),
                       F.lit(1).cast("long").alias("_n"), "_c")
    probes = rows.select("transaction_id", "customer_id",
                         (F.col("timestamp") - F.expr(f"INTERVAL {hours} HOURS")).alias("_t"),
                         F.lit(1).alias("_role"), F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_c"))
    ran = with_running_totals(data.unionByName(probes), "customer_id", ["_t", "_role"],
                              {"_pn": F.col("_n"), "_pc": F.col("_c")}, peers=True)
    per_txn = ran.groupBy("transaction_id", "customer_id").agg(
        F.max(F.when(F.col("_role") == 0, F.col("_pn"))).alias("_n_to"),
        F.max(F.when(F.col("_role") == 0, F.col("_pc"))).alias("_c_to"),
        F.max(F.when(F.col("_role") == 1, F.col("_pn"))).alias("_n_from"),
        F.max(F.when(F.col("_role") == 1, F.col("_pc"))).alias("_c_from"),
    )
    return per_txn.select(
        "transaction_id", "customer_id",
        (F.col("_n_to") - F.col("_n_from")).alias("txns_30d"),
        from_cents(F.col("_c_to") - F.col("_c_from")).alias("spend_30d_eur"))


def customer_sessions(final_txn: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Shopping sessions: a customer's timed rows less than ``gap_minutes`` apart share a session.

    A row opens a session when its gap to the previous row is at least the
    limit; a running count of openings numbers the sessions.  Both steps use
    the skew-safe sequence operators.
    """
    order = ["timestamp", "transaction_id"]
    rows = _timed(final_txn).select("transaction_id", "customer_id", "timestamp",
                                    cents(F.col("amount_in_eur")).alias("_c"))
    prev = with_previous(rows, "customer_id", order, "timestamp", "_prior_ts")
    opens = F.when(F.col("_prior_ts").isNull()
                   | (F.col("timestamp") >= F.col("_prior_ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1).otherwise(0)
    numbered = with_running_totals(prev.withColumn("_open", opens), "customer_id", order,
                                   {"_session": F.col("_open").cast("long")})
    return numbered.groupBy("customer_id", "_session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(from_cents(F.sum("_c")), F.lit(0.0)).alias("spend_eur")).drop("_session")


def interpurchase_histogram(gaps: DataFrame) -> DataFrame:
    """Number of gaps and of customers per whole-day gap length."""
    return gaps.where(F.col("gap_days").isNotNull()).groupBy("gap_days").agg(
        F.count(F.lit(1)).alias("gaps"), F.count_distinct("customer_id").alias("customers"))


# ----------------------------------------------------------- per customer

def amount_outliers(final_txn: DataFrame, threshold: float = 3.0, min_values: int = 3) -> DataFrame:
    """Transactions whose euro amount lies more than ``threshold`` sample deviations from the
    customer's mean (customers with at least ``min_values`` amounts)."""
    eur = F.col("amount_in_eur")
    rows = final_txn.where(eur.isNotNull())
    stats = rows.groupBy("customer_id").agg(F.count(eur).alias("_n"), F.avg(eur).alias("_m"),
                                            F.stddev_samp(eur).alias("_s"))
    stats = stats.where((F.col("_n") >= min_values) & (F.col("_s") > 0))
    z = (eur - F.col("_m")) / F.col("_s")
    return (rows.join(stats, "customer_id")
            .select("transaction_id", "customer_id", "amount_in_eur", z.alias("z_score"))
            .where(F.abs(F.col("z_score")) > F.lit(threshold)))


def currency_country_mismatch(with_country: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Transactions paid in a currency other than the home currency of the customer's country."""
    home = lookup(settings.country_currency, F.col("country"))
    return (with_country.where(~F.coalesce(F.col("currency") == home, F.lit(False)))
            .groupBy("country", "currency")
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("customer_id").alias("customers"),
                 sum_eur(F.col("amount_in_eur")).alias("spend_eur")))


def top_customers_per_country(rfm: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-spending customers of each country, ties at the boundary kept.

    ``rank() <= k`` is planned as a window group limit that also runs before
    the shuffle, so only a few candidates per country and partition move.
    """
    rows = rfm.select("customer_id", "total_spend").join(customers.select("customer_id", "country"), "customer_id")
    w = Window.partitionBy("country").orderBy(F.col("total_spend").desc())
    ranked = rows.withColumn("rank", F.rank().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select("country", "customer_id", "total_spend", "rank")


def at_risk_high_value(features: DataFrame) -> DataFrame:
    """High-value customers who are churning, with contact details."""
    return features.where(F.col("is_high_value") & F.col("is_churning")).select(
        "customer_id", "email", "country", "total_spend", "days_since_last_transaction",
        F.col("is_churning_2").alias("churn_z"))


# -------------------------------------------------- rank-based scores

def quintile_scores(rfm: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 by quintile rank, and the r-f-m cell.

    A value's score is 1 + floor(5 * b / n), b counting strictly worse values.
    That equals 1 plus the number of cut values the value beats, the cut for
    quintile j being the value at sorted index ceil(j * n / 5) - 1 (or, where
    fewer days are better, at n - ceil(j * n / 5)).  All twelve cuts come from
    one shared order-statistics pass.
    """
    columns = {"days_since_last_transaction": False, "transaction_count": True, "total_spend": True}
    row = rfm.agg(*[F.count(c).alias(c) for c in columns]).first()
    counts = {c: row[c] for c in columns}
    wanted = {}
    for c, larger_is_better in columns.items():
        n = counts[c]
        if n:
            cuts = [(j * n + 4) // 5 for j in range(1, 5)]
            wanted[c] = [m - 1 for m in cuts] if larger_is_better else [n - m for m in cuts]
    values = order_statistics_of(rfm, wanted, counts) if wanted else {}

    def score(c: str) -> Column:
        if c not in values:
            return F.lit(None).cast("int")
        total = F.lit(1)
        for v in values[c]:
            beats = (F.col(c) > F.lit(v)) if columns[c] else (F.col(c) < F.lit(v))
            total = total + beats.cast("int")
        return F.when(F.col(c).isNotNull(), total).cast("int")

    scored = rfm.select("customer_id", score("days_since_last_transaction").alias("r_score"),
                        score("transaction_count").alias("f_score"), score("total_spend").alias("m_score"))
    cell = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return scored.withColumn("rfm_cell", cell)


def spend_concentration(rfm: DataFrame, top_pcts: Sequence[int] = (1, 5, 10, 20, 50)) -> DataFrame:
    """Share of all spend held by the top p percent of customers.

    The sum of the k largest values is the sum of values above the k-th
    largest value t plus t times the number of tied places still needed.
    """
    spark = rfm.sparkSession
    n = rfm.count()
    ks = [(n * p + 99) // 100 for p in top_pcts]
    cuts = order_statistics(rfm, "total_spend", [n - k for k in ks if k > 0], n) if n else []
    cut_by_k = dict(zip([k for k in ks if k > 0], cuts))
    spend = F.col("total_spend")
    aggs = [F.sum(cents(spend)).alias("_all")]
    for i, k in enumerate(ks):
        if k > 0:
            t = cut_by_k[k]
            aggs += [F.sum(F.when(spend > F.lit(t), cents(spend))).alias(f"_above{i}"),
                     F.count_if(spend > F.lit(t)).alias(f"_nabove{i}")]
    sums = rfm.agg(*aggs).first()
    rows = []
    for i, (p, k) in enumerate(zip(top_pcts, ks)):
        share = None
        total = sums["_all"]
        if k > 0 and total:
            t_cents = int(round(float(cut_by_k[k]) * 100))
            top = (sums[f"_above{i}"] or 0) + (k - sums[f"_nabove{i}"]) * t_cents
            share = top / total
        rows.append((int(p), int(k), share))
    return spark.createDataFrame(rows, "top_pct int, customers bigint, spend_share double")


def approx_spend_quantiles(rfm: DataFrame, probs: Sequence[float] = (0.5, 0.8, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of total spend; rank error at most n / accuracy."""
    q = rfm.agg(F.percentile_approx("total_spend", list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return q.select(F.explode(pairs).alias("_z")).select(F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))


def approx_heavy_customers(final_txn: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all final transactions, with their row counts.

    Counting per customer is partially aggregated per partition, so it is
    exact and as cheap as a sketch; only customers above the share are kept.
    """
    counts = final_txn.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows_approx"))
    total = counts.agg(F.sum("rows_approx").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("rows_approx") >= F.lit(share) * F.col("_total"))
            .select("customer_id", "rows_approx"))


# ---------------------------------------------------------- point in time

DEFAULT_CUTOFFS = (date(2023, 6, 30), date(2023, 12, 31), date(2024, 6, 30), date(2024, 12, 31))


def features_as_of_dates(final_txn: DataFrame, cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Spend, count, recency and churn per customer at each cutoff, from rows before the next day.

    Each row is tagged with every cutoff it precedes and all cutoffs are
    aggregated in one pass.
    """
    cut = F.array(*[F.lit(c) for c in cutoffs])
    ts = F.col("timestamp")
    rows = _timed(final_txn).withColumn(
        "cutoff", F.explode(F.filter(cut, lambda c: ts < F.date_add(c, 1).cast("timestamp_ntz"))))
    agg = rows.groupBy("cutoff", "customer_id").agg(
        sum_eur(F.col("amount_in_eur")).alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max("timestamp").alias("_last"))
    days = F.datediff(F.col("cutoff"), F.to_date("_last")).cast("long")
    return agg.select("cutoff", "customer_id", "total_spend", "transaction_count",
                      days.alias("days_since_last_transaction"),
                      (days >= F.lit(settings.churn_days)).alias("is_churning"))


def churn_transitions(as_of: DataFrame, cutoffs: Sequence[date] = DEFAULT_CUTOFFS) -> DataFrame:
    """Customers moving between absent, active and churning from one cutoff to the next."""
    state = F.when(F.col("is_churning"), "churning").otherwise("active")
    per_customer = as_of.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("cutoff") == F.lit(c), state)).alias(f"_s{i}") for i, c in enumerate(cutoffs)])
    pairs = F.array(*[
        F.struct(F.lit(a).alias("from_cutoff"), F.lit(b).alias("to_cutoff"),
                 F.coalesce(F.col(f"_s{i}"), F.lit("absent")).alias("from_state"),
                 F.coalesce(F.col(f"_s{i + 1}"), F.lit("absent")).alias("to_state"))
        for i, (a, b) in enumerate(zip(cutoffs, cutoffs[1:]))])
    moves = per_customer.select(F.explode(pairs).alias("_m")).select("_m.*")
    moves = moves.where(~((F.col("from_state") == "absent") & (F.col("to_state") == "absent")))
    return moves.groupBy("from_cutoff", "to_cutoff", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("customers"))
