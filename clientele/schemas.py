"""Schemas of the raw, cleaned and feature tables."""

from pyspark.sql import types as T

RAW_CUSTOMER_COLUMNS = ("customer_id", "country", "signup_date", "email")
RAW_TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "amount", "currency", "timestamp", "category")

CLEAN_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("email", T.StringType()),
])

CLEAN_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
])

FINAL_TRANSACTIONS = T.StructType(CLEAN_TRANSACTIONS.fields + [T.StructField("amount_in_eur", T.DoubleType())])

# The feature table, in output order.
FEATURE_COLUMNS = (
    "customer_id", "email", "country", "signup_date",
    "total_spend", "avg_transaction_amount", "std_transaction_amount",
    "min_transaction_amount", "max_transaction_amount",
    "transaction_count",
    "first_transaction_date", "last_transaction_date",
    "days_since_last_transaction", "customer_tenure_days",
    "mean_interevent_days", "std_interevent_days",
    "preferred_category", "preferred_currency",
    "is_high_value", "is_churning", "is_churning_2", "has_single_transaction",
)

RFM_COLUMNS = (
    "customer_id", "total_spend", "avg_transaction_amount", "std_transaction_amount",
    "min_transaction_amount", "max_transaction_amount", "transaction_count",
    "first_transaction_date", "last_transaction_date", "days_since_last_transaction",
    "customer_tenure_days", "mean_interevent_days", "std_interevent_days",
    "preferred_category", "preferred_currency",
)

FEATURES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "total_spend", "avg_transaction_amount", "std_transaction_amount",
        "min_transaction_amount", "max_transaction_amount")],
    T.StructField("transaction_count", T.LongType()),
    T.StructField("first_transaction_date", T.TimestampNTZType()),
    T.StructField("last_transaction_date", T.TimestampNTZType()),
    T.StructField("days_since_last_transaction", T.LongType()),
    T.StructField("customer_tenure_days", T.LongType()),
    T.StructField("mean_interevent_days", T.DoubleType()),
    T.StructField("std_interevent_days", T.DoubleType()),
    T.StructField("preferred_category", T.StringType()),
    T.StructField("preferred_currency", T.StringType()),
    *[T.StructField(c, T.BooleanType()) for c in (
        "is_high_value", "is_churning", "is_churning_2", "has_single_transaction")],
])
