"""Named analyses over a folder of raw tables.

Every function takes ``(spark, root)``, reads the raw parquet tables under
``root`` and returns a DataFrame.  Analyses run with lenient parsing: text that
does not parse becomes null (the jobs in ``plans.etl`` default to strict).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import affinity, analytics, audits, backtest, currency, fx, history, identity, periods, quality, recommend, sampling, waiting
from clientele.operators import features as feat
from clientele.operators import flags, models
from clientele.operators.cleaning import clean_transactions as clean_txn_op
from clientele.plans import etl, incremental
from clientele.plans import feature_job as feature_job_plan
from clientele.plans.erasure import erase_customers
from clientele.plans.feature_job import build_features
from clientele.plans.persons import PERSON_FEATURES, write_person_features
from clientele.plans.refresh import keep_features_current
from clientele.plans.merge import as_changes, current_customers, merge_changes, merge_latest
from clientele.runtime import scratch_path, staged
from clientele.schemas import FEATURES, FINAL_TRANSACTIONS
from clientele.sources.sinks import read_table_output
from clientele.plans.inputs import load_cleaned
from clientele.settings import LENIENT, TRANSACTION_FILE_ORDER
from clientele.sources import read_customer_master, read_customer_updates, read_fx_rates, read_txn_log


# ------------------------------------------------------------------ cleaning

def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """One valid row per customer: first valid row in file order."""
    return load_cleaned(spark, root).customers


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id: first valid copy in file order; orphans kept."""
    return load_cleaned(spark, root).transactions


def currency_inference(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transactions with the missing-currency marker filled from the customer's country."""
    return load_cleaned(spark, root).inferred


def final_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job's final transactions (inferred, orphans removed, euro amounts)."""
    return load_cleaned(spark, root).final


def etl_without_inference(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job with currency inference switched off, and its written transactions."""
    out = scratch_path(spark, "etl-without-inference")
    settings = LENIENT.with_(infer_missing_currency=False)
    etl.run_etl(read_customer_master(spark, root), read_txn_log(spark, root), out, settings)
    return etl.reload_cleaned(spark, out)[1]


def etl_with_extra_columns(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job with all columns carried through, so each transaction names its file and line."""
    out = scratch_path(spark, "etl-extra")
    done = etl.run_etl(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT, keep_extra=True)
    txn = etl.reload_cleaned(spark, out, done.run_id, done.customers.schema, done.transactions.schema)[1]
    return txn.select(*FINAL_TRANSACTIONS.names, *[c for c in txn.columns if c not in FINAL_TRANSACTIONS.names])


# ------------------------------------------------------------------ features

def interevent_gaps(spark: SparkSession, root: str) -> DataFrame:
    return feat.interevent_gaps(load_cleaned(spark, root, materialize=True).final)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return feat.customer_rfm(load_cleaned(spark, root, materialize=True).final, LENIENT)


def spend_threshold(spark: SparkSession, root: str) -> DataFrame:
    return flags.spend_threshold(_totals(spark, root), LENIENT)


def customer_flags(spark: SparkSession, root: str) -> DataFrame:
    return flags.customer_flags(staged(customer_rfm(spark, root), "rfm"), LENIENT)


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """The 22-column feature table built in memory from the cleaned tables."""
    c = load_cleaned(spark, root, materialize=True)
    return build_features(c.customers, c.final, LENIENT)[0]


# ------------------------------------------------------------------- reports

def customer_audit(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root, materialize=True)
    return quality.customer_audit(c.raw_customers, c.customers)


def transaction_audit(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return quality.transaction_audit(c.raw_txn, c.transactions)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_profile(load_cleaned(spark, root).customers)


def country_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.country_distribution(load_cleaned(spark, root).customers)


def transaction_profile(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return quality.transaction_profile(c.transactions, c.inferred)


def currency_distribution(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return quality.currency_distribution(c.transactions, c.inferred)


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.category_distribution(load_cleaned(spark, root).transactions)


def amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.amount_stats(load_cleaned(spark, root).transactions)


def inference_audit(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return quality.inference_audit(c.transactions, c.inferred)


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return quality.orphan_audit(c.inferred, c.customers, c.raw_txn, c.final)


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.feature_summary(customer_features(spark, root))


def strict_parse_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.strict_parse_check(read_customer_master(spark, root), read_txn_log(spark, root))


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return quality.quality_scorecard(c.raw_customers, c.raw_txn, c.customers)


# ------------------------------------------------------------------ analytics

def _totals(spark: SparkSession, root: str) -> DataFrame:
    """Spend, count and recency per customer, written once since the analyses read it several times."""
    return staged(feat.customer_totals(load_cleaned(spark, root, materialize=True).final, LENIENT), "totals")


def rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    return analytics.quintile_scores(_totals(spark, root))


def rfm_quintile_scores_dated(spark: SparkSession, root: str) -> DataFrame:
    """Quintile scores with spend at the exchange rates of the transaction dates."""
    final = load_cleaned(spark, root, materialize=True).final
    dated = fx.dated_fx_customer_spend(final, read_fx_rates(spark, root))
    totals = feat.customer_totals(final, LENIENT).drop("total_spend").join(
        dated.select("customer_id", F.col("spend_dated_eur").alias("total_spend")), "customer_id")
    return analytics.quintile_scores(staged(totals, "dated-totals"))


def spend_concentration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.spend_concentration(_totals(spark, root))


def interpurchase_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analytics.interpurchase_histogram(interevent_gaps(spark, root))


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.amount_outliers(load_cleaned(spark, root, materialize=True).final)


def currency_country_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return analytics.currency_country_mismatch(load_cleaned(spark, root).final_with_country)


def category_affinity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return affinity.category_affinity_pairs(load_cleaned(spark, root, materialize=True).final)


def monthly_spend_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_spend_rollup(load_cleaned(spark, root).final_with_country)


def quarterly_spend_pivot(spark: SparkSession, root: str) -> DataFrame:
    return analytics.quarterly_spend_pivot(load_cleaned(spark, root).final)


def top_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root, materialize=True)
    return analytics.top_customers_per_country(feat.customer_totals(c.final, LENIENT), c.customers)


def running_spend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.running_spend(load_cleaned(spark, root, materialize=True).final)


def rolling_30d_spend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_spend(load_cleaned(spark, root, materialize=True).final, hours=720)


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Shopping sessions per customer (30 minutes of inactivity end a session), computed in batch."""
    return analytics.customer_sessions(load_cleaned(spark, root, materialize=True).final, gap_minutes=30)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention(load_cleaned(spark, root, materialize=True).final)


def time_to_next_purchase(spark: SparkSession, root: str) -> DataFrame:
    """How long each cohort's customers wait until they buy again, those still waiting included."""
    return waiting.time_to_next_purchase(load_cleaned(spark, root, materialize=True).final)


def monthly_spend_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What new, returned, lost, growing and shrinking customers add to each month's change of spend."""
    return waiting.monthly_spend_bridge(load_cleaned(spark, root, materialize=True).final)


def active_customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers and median purchase of weeks, 30 days and months, from daily summaries stored once."""
    return periods.active_customers(staged(periods.daily_summaries(load_cleaned(spark, root).final), "daily-summaries"))


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_active_customers(load_cleaned(spark, root).final)


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_distinct_customers(load_cleaned(spark, root).final)


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_spend_quantiles(_totals(spark, root))


def approx_heavy_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_heavy_customers(load_cleaned(spark, root).final)


def stratified_customer_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.stratified_sample(load_cleaned(spark, root).customers.persist(), fraction=0.1, seed=42)


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return identity.identity_clusters(c.customers, read_customer_updates(spark, root))


def orphan_transaction_list(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return audits.orphan_transaction_list(c.inferred, c.customers, c.raw_customers)


def _rejected(spark: SparkSession, root: str, table: str) -> DataFrame:
    out = scratch_path(spark, "rejected")
    etl.run_etl(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT)
    return read_table_output(spark, out, table, fmt="parquet")


def txn_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction rows that the cleaning job left out, as written next to its output."""
    return _rejected(spark, root, etl.TRANSACTIONS_REJECTED)


def customer_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows that the cleaning job left out, as written next to its output."""
    return _rejected(spark, root, etl.CUSTOMERS_REJECTED)


def dated_fx_conversion(spark: SparkSession, root: str) -> DataFrame:
    return fx.dated_fx_conversion(load_cleaned(spark, root, materialize=True).final, read_fx_rates(spark, root))


def dated_fx_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Customer spend at fixed rates next to spend at the rates in force on each transaction date."""
    return fx.dated_fx_customer_spend(load_cleaned(spark, root, materialize=True).final, read_fx_rates(spark, root))


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fx.fx_rate_gaps(read_fx_rates(spark, root))


def _events(spark: SparkSession, root: str):
    return history.applicable_events(read_customer_updates(spark, root), LENIENT)


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    return history.scd2_history(load_cleaned(spark, root).customers, _events(spark, root))


def customer_state_as_of(spark: SparkSession, root: str, as_of: datetime = datetime(2024, 1, 1)) -> DataFrame:
    return history.state_as_of(customer_scd2_history(spark, root), as_of)


def customer_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored customer table after the change feed: cleaned customers first, then their changes."""
    target = scratch_path(spark, "customers")
    base = load_cleaned(spark, root).customers
    merge_changes(as_changes(base), target)
    return current_customers(merge_changes(_events(spark, root), target))


def transactions_with_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Final transactions with the customer record in force when they happened."""
    c = load_cleaned(spark, root, materialize=True)
    return history.transactions_with_version(c.final, history.scd2_history(c.customers, _events(spark, root)))


def shared_email_groups(spark: SparkSession, root: str) -> DataFrame:
    return audits.shared_email_groups(load_cleaned(spark, root).customers)


def conflicting_transaction_copies(spark: SparkSession, root: str) -> DataFrame:
    return audits.conflicting_transaction_copies(read_txn_log(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrival_profile(read_txn_log(spark, root))


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return audits.inactive_customers(c.customers, c.final, c.raw_txn)


def latest_wins_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Final transactions from a stored table where a later valid copy of an id replaces the earlier one."""
    c = load_cleaned(spark, root)
    copies = clean_txn_op(c.raw_txn, keep=TRANSACTION_FILE_ORDER, last_wins=True)
    latest = merge_latest(copies, scratch_path(spark, "latest"), "transactions", "transaction_id", TRANSACTION_FILE_ORDER)
    latest = latest.drop(*TRANSACTION_FILE_ORDER)
    return currency.final_transactions(latest, c.customers, LENIENT)


def features_as_of_dates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.features_as_of_dates(load_cleaned(spark, root).final)


def churn_transitions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.churn_transitions(features_as_of_dates(spark, root))


def refunds_by_customer(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return audits.refunds_by_customer(c.raw_txn, c.customers)


def signup_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root)
    return analytics.signup_to_first_purchase(c.final, c.customers)


def at_risk_high_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.at_risk_high_value(customer_features(spark, root))


def category_trend_yoy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_trend_yoy(load_cleaned(spark, root).final)


# ------------------------------------------------------------------- jobs

def etl_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the cleaning job (lenient parsing) into a fresh folder and reads back its transactions."""
    out = scratch_path(spark, "etl-job")
    etl.run_etl(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT)
    return etl.reload_cleaned(spark, out)[1]


def feature_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the cleaning job, reloads its written tables and runs the feature job on them."""
    out = scratch_path(spark, "feature-job")
    etl.run_etl(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT)
    customers, txn = etl.reload_cleaned(spark, out)
    feature_job_plan.run_feature_job(customers, txn, out, LENIENT)
    return read_table_output(spark, out, feature_job_plan.FEATURES_OUT, FEATURES)


def features_per_person(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with the ids that share email addresses taken as one person."""
    c, out = load_cleaned(spark, root, materialize=True), scratch_path(spark, "person-features")
    write_person_features(c.customers, c.final, identity.identity_clusters(c.customers, read_customer_updates(spark, root)), out, LENIENT)
    return read_table_output(spark, out, PERSON_FEATURES, fmt="parquet")


def feature_rerun_new_settings(spark: SparkSession, root: str) -> DataFrame:
    """Features built again from the written tables, with another reference date and other thresholds."""
    out = scratch_path(spark, "feature-rerun")
    etl.run_etl(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT)
    other = LENIENT.with_(reference_date=date(2024, 6, 30), high_value_quantile=0.9, churn_days=90)
    for settings in (LENIENT, other):
        feature_job_plan.run_feature_job(*etl.reload_cleaned(spark, out), out, settings)
    return read_table_output(spark, out, feature_job_plan.FEATURES_OUT, FEATURES)


def full_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning and feature jobs in one application, tables handed over in memory."""
    out = scratch_path(spark, "full-job")
    feature_job_plan.run_full_job(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT)
    return read_table_output(spark, out, feature_job_plan.FEATURES_OUT, FEATURES)


def feature_changes_between_runs(spark: SparkSession, root: str, run_at: str = "2024-10-01 00:00:00") -> DataFrame:
    """What changed for customers between a full job over the files that arrived before ``run_at`` and one over all."""
    raw_c, raw_t = read_customer_master(spark, root), read_txn_log(spark, root)
    arrived, runs = F.col("ingested_at") < F.lit(run_at).cast("timestamp_ntz"), []
    for txn in (raw_t.where(arrived), raw_t):
        out = scratch_path(spark, "feature-changes")
        feature_job_plan.run_full_job(raw_c, txn, out, LENIENT)
        runs.append(read_table_output(spark, out, feature_job_plan.FEATURES_OUT, FEATURES))
    return feat.feature_changes(*runs)


def cleaned_reload_features(spark: SparkSession, root: str) -> DataFrame:
    """Features computed from the cleaned tables written as CSV and read back with their types."""
    out = scratch_path(spark, "reload")
    etl.run_etl(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT)
    customers, txn = etl.reload_cleaned(spark, out)
    return build_features(customers, txn, LENIENT)[0]


def etl_rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A cleaning run stopped after writing but before committing, then run again."""
    out = scratch_path(spark, "rerun")
    raw_c, raw_t = read_customer_master(spark, root), read_txn_log(spark, root)
    etl.run_etl(raw_c, raw_t, out, LENIENT, commit=False)
    etl.run_etl(raw_c, raw_t, out, LENIENT)
    return etl.reload_cleaned(spark, out)[1]


def incremental_txn_load(spark: SparkSession, root: str, batch_days: int = 91) -> DataFrame:
    """Transactions loaded in arrival batches and merged, first accepted copy kept."""
    c = load_cleaned(spark, root)
    return incremental.incremental_load(c.raw_txn, staged(c.customers, "customers"), scratch_path(spark, "incremental"), batch_days)


def incremental_load_restart(spark: SparkSession, root: str, batch_days: int = 91) -> DataFrame:
    """An incremental load stopped inside a batch (written, not committed) and resumed."""
    c, target = load_cleaned(spark, root), scratch_path(spark, "incremental-restart")
    customers = staged(c.customers, "customers")
    periods = incremental.open_periods(c.raw_txn, target, batch_days)
    half = len(periods) // 2
    for first, last in periods[:half]:
        incremental.load_period(c.raw_txn, customers, target, first, last)
    for first, last in periods[half : half + 1]:
        incremental.load_period(c.raw_txn, customers, target, first, last, commit=False)
    return incremental.incremental_load(c.raw_txn, customers, target, batch_days)


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Customers deleted in the change feed erased from all that a full job has written, and how many rows that were."""
    out = scratch_path(spark, "erasure")
    feature_job_plan.run_full_job(read_customer_master(spark, root), read_txn_log(spark, root), out, LENIENT)
    return erase_customers(spark, out, history.deleted_customers(_events(spark, root)))


def churn_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well each churn flag, set at past dates, foretold who would not buy in the next 90 days."""
    return backtest.churn_rule_backtest(load_cleaned(spark, root).final)


def category_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Categories that each customer may like and hasn't bought yet."""
    return recommend.recommend_categories(load_cleaned(spark, root).final)


def incremental_feature_refresh(spark: SparkSession, root: str, batch_days: int = 122) -> DataFrame:
    """The feature table kept current over all batches of landing files, the last one delivered twice."""
    c, target = load_cleaned(spark, root), scratch_path(spark, "features-kept-current")
    customers = staged(c.customers, "customers")
    keep_features_current(c.raw_txn, customers, target, batch_days)
    return keep_features_current(c.raw_txn, customers, target, batch_days)


# ------------------------------------------------------------------- models

def kmeans_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.kmeans_segments(_totals(spark, root))


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    c = load_cleaned(spark, root, materialize=True)
    return models.churn_propensity(c.final, c.customers)


def clv_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.clv_forecast(load_cleaned(spark, root, materialize=True).final)


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return models.transaction_anomaly_scores(load_cleaned(spark, root, materialize=True).final)
