"""Parquet readers for the raw input tables.

Each reader returns the table lazily; Spark prunes the columns and pushes the
filters of the later plan into the parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """CRM export rows: customer_id, country, signup_date, email, source_file, line_no."""
    return read_table(spark, root, "customer_master")


def read_txn_log(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale rows as landed, with source_file, line_no and ingested_at."""
    return read_table(spark, root, "txn_log")


def read_customer_updates(spark: SparkSession, root: str) -> DataFrame:
    """Customer change feed: upserts and deletes with change and arrival times."""
    return read_table(spark, root, "customer_updates")


def read_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Published daily exchange rates to euros, corrections included."""
    return read_table(spark, root, "fx_rates")
