"""Normalising, filtering and keep-first deduplication of the raw tables.

"Keep first" follows the file order recorded in the raw rows (source file and
line, and for transactions the arrival time of the landing file).  Each
dedup is one shuffle on its key; Spark plans ``row_number() = 1`` as a
window group limit, so only the first row per key survives the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import fill_missing_code, fold_country, fold_email, parse_date, parse_timestamp_ntz
from clientele.settings import CUSTOMER_FILE_ORDER, DEFAULT, TRANSACTION_FILE_ORDER, Settings

CUSTOMER_COLUMNS = ("customer_id", "country", "signup_date", "email")
TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "amount", "currency", "timestamp", "category")


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) in the given order."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


# ---------------------------------------------------------------- customers

def normalize_customers(raw: DataFrame) -> DataFrame:
    """Upper-case country, lower-case email, parse signup_date (null when invalid)."""
    return raw.withColumns({
        "country": fold_country(F.col("country")),
        "email": fold_email(F.col("email")),
        "signup_date": parse_date(F.col("signup_date")),
    })


def valid_customer(settings: Settings = DEFAULT) -> Column:
    return F.col("customer_id").isNotNull() & F.col("country").isin(*settings.valid_countries)


def filter_customers(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows with an id and an allowed country (a null or padded country is dropped)."""
    return df.where(valid_customer(settings))


def clean_customers(raw: DataFrame, settings: Settings = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """One valid row per customer_id: the first valid row in file order."""
    valid = filter_customers(normalize_customers(raw), settings)
    first = keep_first(valid, "customer_id", CUSTOMER_FILE_ORDER)
    return first.select(*CUSTOMER_COLUMNS, *keep)


# ------------------------------------------------------------- transactions

def normalize_transactions(raw: DataFrame) -> DataFrame:
    """Fill and fold currency and category; parse the timestamp (null when invalid)."""
    return raw.withColumns({
        "currency": fill_missing_code(F.col("currency"), upper=True),
        "category": fill_missing_code(F.col("category"), upper=False),
        "timestamp": parse_timestamp_ntz(F.col("timestamp")),
    })


def valid_transaction() -> Column:
    return (
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("amount") > 0)
    )


def filter_transactions(df: DataFrame) -> DataFrame:
    """Rows with both ids and a positive amount; refunds and empty amounts are dropped."""
    return df.where(valid_transaction())


def number_copies(valid: DataFrame, arranged: bool = False) -> DataFrame:
    """Adds ``_pos``: 1 for the first copy of its transaction_id in file order.

    Ids are dealt out by range (unless the rows are ``arranged`` so already), so the partitions ascend in transaction_id and
    the rows can be written in that order without being moved again.
    """
    place = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*TRANSACTION_FILE_ORDER))
    return (valid if arranged else valid.repartitionByRange("transaction_id")).withColumn("_pos", place)


def clean_transactions(raw: DataFrame, keep: Sequence[str] = (), last_wins: bool = False) -> DataFrame:
    """One row per transaction_id: the first valid copy in file order.

    With ``last_wins`` the last valid copy is kept instead, so later
    corrections replace earlier rows.
    """
    valid = filter_transactions(normalize_transactions(raw))
    chosen = keep_first(valid, "transaction_id", TRANSACTION_FILE_ORDER, last=last_wins)
    return chosen.select(*TRANSACTION_COLUMNS, *keep)
