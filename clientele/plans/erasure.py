"""Erasing customers from everything the jobs have written.

Each table that holds rows of these customers is written again without them and committed as one run, so readers see all
tables with them or all without.  Other rows keep their values: thresholds and flags aren't worked out anew.  Versions of earlier runs
stay on disk, as after every run; the retention policy that removes them completes an erasure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientele.plans.etl import CUSTOMERS_OUT, CUSTOMERS_REJECTED, TRANSACTIONS_OUT, TRANSACTIONS_REJECTED
from clientele.plans.feature_job import FEATURES_OUT
from clientele.runtime import staged
from clientele.schemas import CLEAN_CUSTOMERS, FEATURES, FINAL_TRANSACTIONS
from clientele.sources.sinks import commit_run, new_run_id, read_table_output, write_table

#: Written table -> its schema (None: Parquet, which knows it), the column it is sorted by, and where the receipt counts its rows.
_TABLES: dict[str, tuple[StructType | None, str | None, str]] = {
    CUSTOMERS_OUT: (CLEAN_CUSTOMERS, "customer_id", "customer_rows"),
    TRANSACTIONS_OUT: (FINAL_TRANSACTIONS, "transaction_id", "transaction_rows"),
    FEATURES_OUT: (FEATURES, None, "feature_rows"),
    CUSTOMERS_REJECTED: (None, None, "quarantine_rows"),
    TRANSACTIONS_REJECTED: (None, None, "quarantine_rows"),
}
RECEIPT = ("customer_rows", "transaction_rows", "feature_rows", "quarantine_rows")


def erase_customers(spark: SparkSession, output_dir: str, erased: DataFrame) -> DataFrame:
    """Removes all rows of the customers in ``erased`` (customer_id, deleted_at) from the five tables under ``output_dir``.

    Returns a receipt: one row for each of these customers with the number of rows removed from each table.  Tables without such rows
    aren't written again, so a second run changes nothing.  Rows without a customer_id stay.
    """
    erased, run_id, found, written = staged(erased.select("customer_id", "deleted_at"), "erased"), new_run_id(), [], False
    ids = erased.select("customer_id")
    for table, (schema, order, counted) in _TABLES.items():
        rows = read_table_output(spark, output_dir, table, schema, fmt="csv" if schema else "parquet")
        gone = staged(rows.join(ids, "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias("n")), "removed")
        found.append(gone.withColumn("counted", F.lit(counted)))
        if not gone.isEmpty():
            write_table(rows.join(ids, "customer_id", "left_anti").select(*rows.columns), output_dir, table, run_id,
                        fmt="csv" if schema else "parquet", sort_by=order)
            written = True
    if written:
        commit_run(spark, output_dir, run_id)
    removed = found[0]
    for more in found[1:]:
        removed = removed.union(more)
    counts = removed.groupBy("customer_id").pivot("counted", list(RECEIPT)).agg(F.sum("n"))
    return erased.join(counts, "customer_id", "left").fillna(0, list(RECEIPT)).select("customer_id", "deleted_at", *RECEIPT)
