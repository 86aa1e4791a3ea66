"""Currency inference, orphan removal and euro conversion.

The customer's country is attached with a single left join on customer_id.
That one join serves both currency inference and orphan removal (a cleaned
customer always has a country), so the final table costs one shuffle of the
transactions.  Adaptive execution broadcasts the customers when they are
small and splits the walk-in account's skewed partition when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import lookup, round2
from clientele.operators.cleaning import TRANSACTION_COLUMNS
from clientele.settings import DEFAULT, MISSING, Settings


def with_customer_country(txn: DataFrame, customers: DataFrame, name: str = "_country") -> DataFrame:
    """Adds the cleaned customer's country; null when the customer is not a cleaned customer."""
    countries = customers.select("customer_id", F.col("country").alias(name))
    return txn.join(countries, "customer_id", "left")


def with_needed_country(txn: DataFrame, customers: DataFrame, name: str = "_country") -> DataFrame:
    """``with_customer_country`` for more customers than can be broadcast, arranged by ranges of transaction_id.

    Only ids are sent to the customers.  What comes back are the orphans and the countries of transactions without
    a currency; these short rows then travel with the transactions, which so move once.  Known customers of other transactions
    get an empty text as country.
    """
    ids = txn.select("transaction_id", "customer_id", (F.col("currency") == F.lit(MISSING)).alias("_needed"))
    # Hashing the customers spares the ids a sort.
    answers = with_customer_country(ids, customers.hint("shuffle_hash"), name).where(F.col(name).isNull() | F.col("_needed"))
    both = txn.withColumn("_answer", F.lit(False)).unionByName(
        answers.drop("_needed").withColumn("_answer", F.lit(True)), allowMissingColumns=True).repartitionByRange("transaction_id")
    # An answer comes before the transactions that it belongs to.
    w = Window.partitionBy("transaction_id", "customer_id").orderBy(F.desc("_answer")).rowsBetween(Window.unboundedPreceding, 0)
    told = both.withColumns({"_told": F.first("_answer").over(w), name: F.first(name).over(w)}).where("NOT _answer")
    return told.withColumn(name, F.when(F.col("_told"), F.col(name)).otherwise("")).drop("_answer", "_told")


def inferred_currency(settings: Settings = DEFAULT, country: str = "_country"):
    """Currency with the missing marker replaced by the home currency of the country."""
    home = F.coalesce(lookup(settings.country_currency, F.col(country)), F.lit(MISSING))
    return F.when(F.col("currency") == F.lit(MISSING), home).otherwise(F.col("currency"))


def infer_currency(txn: DataFrame, customers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned transactions, orphans kept, with 'NA' currencies filled from the customer's country."""
    joined = with_customer_country(txn, customers)
    return joined.withColumn("currency", inferred_currency(settings)).select(*txn.columns)


def remove_orphans(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose customer is a cleaned customer."""
    return txn.join(customers.select("customer_id"), "customer_id", "left_semi")


def amount_in_eur(settings: Settings = DEFAULT):
    """Amount times the fixed rate of its currency, rounded per row; null without a rate."""
    return round2(F.col("amount") * lookup(settings.eur_rates, F.col("currency")), settings.half_even)


def add_amount_in_eur(txn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return txn.withColumn("amount_in_eur", amount_in_eur(settings))


def inference_join(clean_txn: DataFrame, clean_cust: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned transactions with the customer's country (``_country``, null for orphans), the
    cleaned currency (``_cleaned_currency``) and the currency after inference (when enabled)."""
    joined = with_customer_country(clean_txn, clean_cust).withColumn("_cleaned_currency", F.col("currency"))
    if settings.infer_missing_currency:
        joined = joined.withColumn("currency", inferred_currency(settings))
    return joined


def final_from_joined(joined: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Orphans removed and euro amounts added to the output of ``inference_join``."""
    kept = joined.where(F.col("_country").isNotNull())
    extra = [c for c in joined.columns if c not in TRANSACTION_COLUMNS and not c.startswith("_")]
    return add_amount_in_eur(kept.select(*TRANSACTION_COLUMNS, *extra), settings)


def final_transactions(clean_txn: DataFrame, clean_cust: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Inference (when enabled), orphan removal and euro conversion in one join."""
    return final_from_joined(inference_join(clean_txn, clean_cust, settings), settings)
