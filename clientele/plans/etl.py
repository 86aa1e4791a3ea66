"""The cleaning job: clean, report, infer currencies, drop orphans, convert and write.

Outputs (one committed run under ``output_dir``):

* ``customers_cleaned``: customer_id, country, signup_date, email, sorted by id;
* ``transactions_cleaned``: final transactions with amount_in_eur, sorted by id;
* ``customers_rejected`` and ``transactions_rejected``: the raw rows left out, each with the reason;
* ``reports/<name>``: the quality reports as small parquet tables.

In strict mode (the default) any present signup date or timestamp text that
does not parse fails the run before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientele.operators import audits, quality
from clientele.operators.cleaning import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS, clean_customers, filter_transactions, normalize_transactions, number_copies
from clientele.operators.currency import final_from_joined, inferred_currency, with_customer_country, with_needed_country
from clientele.schemas import CLEAN_CUSTOMERS, FINAL_TRANSACTIONS
from clientele.settings import DEFAULT, TRANSACTION_FILE_ORDER, Settings
from clientele.sources.sinks import commit_run, new_run_id, read_table_output, write_table

CUSTOMERS_OUT = "customers_cleaned"
TRANSACTIONS_OUT = "transactions_cleaned"
CUSTOMERS_REJECTED = "customers_rejected"
TRANSACTIONS_REJECTED = "transactions_rejected"

#: From this many customers on, their countries are too large to be broadcast under Spark's default limit.
MANY_CUSTOMERS = 300_000


@dataclass
class EtlResult:
    customers: DataFrame
    transactions: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    run_id: str | None = None


def etl_reports(raw_customers: DataFrame, raw_txn: DataFrame, customers: DataFrame, txn: DataFrame,
                inferred: DataFrame | None, orphans: DataFrame, final: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of all quality reports (the inference ones only when inference ran).

    Some reports run jobs while they are built (exact medians), so each is a
    function and the caller decides when and where to run it.
    """
    after = inferred if inferred is not None else txn
    stages = ["before_inference"] if inferred is None else ["before_inference", "after_inference"]
    reports = {
        "customer_audit": lambda: quality.customer_audit(raw_customers, customers),
        "transaction_audit": lambda: quality.transaction_audit(raw_txn, txn),
        "customer_profile": lambda: quality.customer_profile(customers),
        "country_distribution": lambda: quality.country_distribution(customers),
        "category_distribution": lambda: quality.category_distribution(txn),
        "amount_stats": lambda: quality.amount_stats(txn),
        "transaction_profile": lambda: quality.transaction_profile(txn, after).where(F.col("stage").isin(stages)),
        "currency_distribution": lambda: quality.currency_distribution(txn, after).where(F.col("stage").isin(stages)),
        "orphan_audit": lambda: quality.removal_audit(orphans, raw_txn, final),
    }
    if inferred is not None:
        reports["inference_audit"] = lambda: quality.inference_audit(txn, inferred)
    return reports


def run_concurrently(tasks: dict[str, Callable[[], object]], spark: SparkSession, threads: int = 8) -> dict[str, object]:
    """Runs independent Spark actions from several driver threads so their jobs overlap."""
    # Worker threads inherit the caller's job group and local properties, so
    # cancelling or labelling the caller's jobs also covers theirs.
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        inherit = inheritable_thread_target(spark)
        futures = {name: pool.submit(inherit(task)) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def run_etl(raw_customers: DataFrame, raw_txn: DataFrame, output_dir: str, settings: Settings = DEFAULT,
            run_id: str | None = None, commit: bool = True, keep_extra: bool = False) -> EtlResult:
    """Runs the cleaning job and writes its outputs as one committed run.

    With ``keep_extra`` the columns that the job does not know pass through unchanged, with the values of
    the raw row that was kept.
    """
    spark = raw_customers.sparkSession
    if settings.strict_parsing:
        quality.enforce_strict(raw_customers, raw_txn)
    run_id = run_id or new_run_id()
    extra_c = [c for c in raw_customers.columns if keep_extra and c not in CUSTOMER_COLUMNS]
    extra_t = [c for c in raw_txn.columns if keep_extra and c not in TRANSACTION_COLUMNS]
    customers = clean_customers(raw_customers, settings, extra_c).persist(StorageLevel.MEMORY_AND_DISK)
    # The transactions are arranged once, by id.  This one table serves all that follows: both sides of
    # inference, the reports, the rejected rows and the final ones, which it has in order.
    valid = filter_transactions(normalize_transactions(raw_txn)).select(
        *TRANSACTION_COLUMNS, *dict.fromkeys([*extra_t, *TRANSACTION_FILE_ORDER]))
    # A small table of customers is left to be broadcast.
    many = customers.count() >= MANY_CUSTOMERS
    located = with_needed_country(valid, customers) if many else with_customer_country(valid, customers)
    copies = number_copies(located, arranged=many).persist(StorageLevel.MEMORY_AND_DISK)
    txn = copies.where("_pos = 1").select(*TRANSACTION_COLUMNS, *extra_t, "_country")
    inferred = txn.withColumn("currency", inferred_currency(settings)) if settings.infer_missing_currency else None
    final = final_from_joined(txn if inferred is None else inferred, settings)
    builders = etl_reports(raw_customers, raw_txn, customers, txn, inferred, txn.where("_country IS NULL"), final)

    def report_task(name: str, build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        def task() -> DataFrame:
            report = build()
            write_table(report, output_dir, f"reports/{name}", run_id, fmt="parquet")
            return report
        return task

    tasks: dict[str, Callable[[], object]] = {n: report_task(n, b) for n, b in builders.items()}
    tasks["_customers"] = lambda: write_table(customers, output_dir, CUSTOMERS_OUT, run_id, sort_by="customer_id")
    tasks["_transactions"] = lambda: write_table(final.sortWithinPartitions("transaction_id"), output_dir, TRANSACTIONS_OUT, run_id)
    tasks["_customers_rejected"] = lambda: write_table(
        audits.customer_quarantine(raw_customers, settings), output_dir, CUSTOMERS_REJECTED, run_id, fmt="parquet")
    tasks["_transactions_rejected"] = lambda: write_table(
        audits.txn_quarantine(raw_txn, copies), output_dir, TRANSACTIONS_REJECTED, run_id, fmt="parquet")
    done = run_concurrently(tasks, spark)
    if commit:
        commit_run(spark, output_dir, run_id)
    reports = {n: r for n, r in done.items() if not n.startswith("_")}
    return EtlResult(customers, final, reports, run_id)


def reload_cleaned(spark, output_dir: str, run_id: str | None = None, customers_schema: StructType = CLEAN_CUSTOMERS,
                   transactions_schema: StructType = FINAL_TRANSACTIONS) -> tuple[DataFrame, DataFrame]:
    """Reads the cleaned customers and final transactions of the newest committed run,
    typed with the cleaned schemas (other ones for tables written with extra columns)."""
    customers = read_table_output(spark, output_dir, CUSTOMERS_OUT, customers_schema, run_id=run_id)
    txn = read_table_output(spark, output_dir, TRANSACTIONS_OUT, transactions_schema, run_id=run_id)
    return customers, txn
