"""The cleaned tables every analysis starts from.

Analyses that read the cleaned tables more than once (the per-customer
features read the final transactions for the hot-key count, the ordered
window, the bucket summaries and the reference date) first write them once as
parquet in the shared checkpoint folder.  Every later read scans that table,
pruned to the columns it needs, instead of re-running the cleaning, and a
lost executor re-reads the table instead of recomputing the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators.cleaning import clean_customers, clean_transactions
from clientele.operators.currency import final_from_joined, final_transactions, infer_currency, inference_join
from clientele.runtime import scratch_path
from clientele.settings import LENIENT, Settings
from clientele.sources import read_customer_master, read_txn_log


@dataclass
class Cleaned:
    raw_customers: DataFrame
    raw_txn: DataFrame
    customers: DataFrame
    transactions: DataFrame
    settings: Settings
    _final: DataFrame | None = field(default=None, repr=False)

    @property
    def inferred(self) -> DataFrame:
        """Cleaned transactions with currencies inferred, orphans still included."""
        return infer_currency(self.transactions, self.customers, self.settings)

    @property
    def final(self) -> DataFrame:
        """The final transactions: inferred (when enabled), orphans removed, with amount_in_eur."""
        if self._final is None:
            return final_transactions(self.transactions, self.customers, self.settings)
        return self._final

    @property
    def final_with_country(self) -> DataFrame:
        """The final transactions with the customer's country, from the one join that also infers currencies."""
        joined = inference_join(self.transactions, self.customers, self.settings)
        return final_from_joined(joined.withColumn("country", F.col("_country")), self.settings)

    def materialized(self) -> Cleaned:
        """The same tables with cleaned customers and final transactions written once as
        parquet under the shared checkpoint folder and read back (columns prune, filters push)."""
        spark = self.customers.sparkSession
        customers = stage(self.customers, scratch_path(spark, "clean-customers"))
        final = stage(final_transactions(self.transactions, customers, self.settings),
                      scratch_path(spark, "final-transactions"))
        return Cleaned(self.raw_customers, self.raw_txn, customers, self.transactions, self.settings, final)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as parquet to a fresh folder and returns the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cleaned_from(raw_customers: DataFrame, raw_txn: DataFrame, settings: Settings = LENIENT) -> Cleaned:
    return Cleaned(raw_customers, raw_txn, clean_customers(raw_customers, settings),
                   clean_transactions(raw_txn), settings)


def load_cleaned(spark: SparkSession, root: str, settings: Settings = LENIENT, materialize: bool = False) -> Cleaned:
    """Reads the raw tables under ``root`` and cleans them (lenient parsing unless asked)."""
    c = cleaned_from(read_customer_master(spark, root), read_txn_log(spark, root), settings)
    return c.materialized() if materialize else c
