"""Stored tables that hold the latest row of each key.

A delivery is merged with the stored rows: per key the row that is last in the table's order stays.  So
late or repeated deliveries cannot undo a newer row, and merging the same rows again changes nothing.
Deletions are rows too; readers leave them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.sources.sinks import commit_run, new_run_id, read_table_output, write_table


def merge_latest(incoming: DataFrame, target: str, table: str, key: str, order: Sequence[str]) -> DataFrame:
    """Merges ``incoming`` into ``table`` under ``target`` and returns the stored table.

    Null sorts before all values of an ``order`` column.
    """
    spark, run_id = incoming.sparkSession, new_run_id()
    try:
        incoming = read_table_output(spark, target, table, fmt="parquet").unionByName(incoming)
    except FileNotFoundError:
        pass  # the first delivery
    newest = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    latest = incoming.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")
    write_table(latest, target, table, run_id, fmt="parquet")
    commit_run(spark, target, run_id)
    return read_table_output(spark, target, table, fmt="parquet", run_id=run_id)


CHANGE_COLUMNS = ("customer_id", "op", "country", "signup_date", "email", "changed_at", "change_id")


def as_changes(customers: DataFrame) -> DataFrame:
    """Cleaned customers as changes older than all others."""
    return customers.withColumns({"op": F.lit("upsert"), "changed_at": F.lit(None).cast("timestamp_ntz"),
                                  "change_id": F.lit(None).cast("long")})


def merge_changes(changes: DataFrame, target: str) -> DataFrame:
    """Merges normalised customer changes into the customer table under ``target``."""
    return merge_latest(changes.select(*CHANGE_COLUMNS), target, "customers", "customer_id", ("changed_at", "change_id"))


def current_customers(stored: DataFrame) -> DataFrame:
    """The customers of a stored table that are not deleted."""
    return stored.where("op = 'upsert'").select(
        "customer_id", "country", "signup_date", "email", F.col("change_id").alias("last_change_id"))
