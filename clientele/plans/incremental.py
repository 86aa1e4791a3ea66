"""Incremental transaction loading in arrival order, with restart.

Each batch takes the landing files of an arrival period that no earlier batch has committed, however
late they turn up.  It is cleaned on its own, and only transaction ids never accepted before
are merged, so an accepted row is never replaced.  The accepted ids include orphans: an id whose first
valid copy is an orphan stays lost, as in the full cleaning job.

A batch writes three tables and becomes visible only through its commit marker::

    files      landing files it has loaded (ingested_at, source_file)
    accepted   cleaned transactions it has accepted, orphans included
    rows       its final transactions (inferred, converted)

A batch stopped half way leaves nothing visible; its files are still open and are loaded by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import day_number
from clientele.operators.cleaning import clean_transactions
from clientele.operators.currency import final_transactions
from clientele.settings import LENIENT, Settings
from clientele.sources.batch_store import BatchStore

FILE = ["ingested_at", "source_file"]


def open_files(raw_txn: DataFrame, store: BatchStore) -> DataFrame:
    """Landing files that no committed batch has loaded."""
    files, done = raw_txn.select(*FILE).distinct(), store.read("files")
    return files if done is None else files.join(done, FILE, "left_anti")


def open_periods(raw_txn: DataFrame, target: str, batch_days: int) -> list[tuple[str, str]]:
    """First and last arrival time of each period with open files, in order (one small row a period)."""
    store = BatchStore(raw_txn.sparkSession, target)
    period = F.floor(day_number(F.col("ingested_at")) / F.lit(batch_days))
    rows = (open_files(raw_txn, store).groupBy(period.alias("period"))
            .agg(F.min("ingested_at").cast("string").alias("first"), F.max("ingested_at").cast("string").alias("last")))
    return [(r["first"], r["last"]) for r in sorted(rows.collect(), key=lambda r: r["period"])]


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The merged final transactions of all committed batches."""
    rows = BatchStore(spark, target).read("rows")
    if rows is None:
        raise FileNotFoundError(f"no committed batch under {target}")
    return rows


def load_period(raw_txn: DataFrame, customers: DataFrame, target: str, first: str, last: str,
                settings: Settings = LENIENT, commit: bool = True,
                then: Callable[[BatchStore, int, str, DataFrame], None] | None = None) -> None:
    """Loads the open files that arrived from ``first`` to ``last`` as one batch.

    ``then`` may write further tables from the batch's final transactions; they are committed with it.
    """
    store = BatchStore(raw_txn.sparkSession, target)
    batch, attempt = max(store.committed(), default=-1) + 1, store.new_attempt()
    kind = raw_txn.schema["ingested_at"].dataType
    arrived = raw_txn.where(F.col("ingested_at").between(F.lit(first).cast(kind), F.lit(last).cast(kind)))
    files = store.write(open_files(arrived, store), "files", batch, attempt)
    cleaned = clean_transactions(arrived.join(files, FILE, "left_semi"))
    seen = store.read("accepted")
    if seen is not None:
        cleaned = cleaned.join(seen.select("transaction_id"), "transaction_id", "left_anti")
    accepted = store.write(cleaned, "accepted", batch, attempt)
    rows = store.write(final_transactions(accepted, customers, settings), "rows", batch, attempt)
    if then:
        then(store, batch, attempt, rows)
    if commit:
        store.commit(batch, attempt)


def incremental_load(raw_txn: DataFrame, customers: DataFrame, target: str, batch_days: int = 30,
                     settings: Settings = LENIENT) -> DataFrame:
    """Loads every file not yet committed, period by period in arrival order; returns the target."""
    for first, last in open_periods(raw_txn, target, batch_days):
        load_period(raw_txn, customers, target, first, last, settings)
    return read_target(raw_txn.sparkSession, target)
