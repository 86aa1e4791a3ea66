"""Customer change feed: current state by merge, version history and point-in-time state.

Events are deduplicated by change_id (re-deliveries are identical), normalised
like the cleaned customers, and upserts with an invalid country are dropped.
The applicable order per customer is (changed_at, change_id); arrival time
plays no part, so out-of-order delivery does not change the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.cleaning import normalize_customers
from clientele.operators.sequences import with_next, with_running_totals
from clientele.settings import DEFAULT, Settings

STATE_COLUMNS = ("customer_id", "country", "signup_date", "email")


def applicable_events(updates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One normalised row per change_id with a customer; invalid-country upserts removed."""
    events = updates.where(F.col("customer_id").isNotNull()).dropDuplicates(["change_id"])
    events = normalize_customers(events)
    keep = (F.col("op") == "delete") | ((F.col("op") == "upsert") & F.col("country").isin(*settings.valid_countries))
    return events.where(keep)


def upsert_merge(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Each customer's current record after its latest event: deletes remove, upserts set all fields.

    The latest event per customer is one partially aggregated ``max_by``; the
    merge is a single full outer join on customer_id.
    """
    order = F.struct("changed_at", "change_id")
    latest = events.groupBy("customer_id").agg(
        F.max_by(F.struct("op", "country", "signup_date", "email", "change_id"), order).alias("_e"))
    merged = customers.select(*STATE_COLUMNS).join(latest, "customer_id", "full")
    has_event = F.col("_e").isNotNull()
    out = merged.where(~has_event | (F.col("_e.op") == "upsert")).select(
        "customer_id",
        *[F.when(has_event, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS[1:]],
        F.col("_e.change_id").alias("last_change_id"),
    )
    return out


def deleted_customers(events: DataFrame) -> DataFrame:
    """Customers whose latest event is a deletion, with its time (``deleted_at``)."""
    latest = events.groupBy("customer_id").agg(F.max_by(F.struct("op", "changed_at"), F.struct("changed_at", "change_id")).alias("_e"))
    return latest.where("_e.op = 'delete'").select("customer_id", F.col("_e.changed_at").alias("deleted_at"))


def transactions_with_version(final_txn: DataFrame, history: DataFrame) -> DataFrame:
    """Final transactions with the customer version in force at their time (nulls if there is none)."""
    t = F.col("timestamp")
    versions = history.withColumnRenamed("customer_id", "_id")
    in_force = ((F.col("customer_id") == F.col("_id")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > t)) & t.isNotNull())
    return final_txn.join(versions, in_force, "left").select(
        "transaction_id", "customer_id", "timestamp", "amount_in_eur", "version", "country", "signup_date", "email")


def scd2_history(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of every customer with its validity interval.

    Version 0 is the cleaned row (valid from the beginning).  Each event closes
    the open version; an upsert opens version = number of the customer's
    events so far, a delete opens none.  Numbering and the next event's time
    come from the skew-safe sequence operators, so a customer with a huge
    number of changes is split by time instead of landing in one task.
    """
    order = ["changed_at", "change_id"]
    counted = with_running_totals(events, "customer_id", order, {"version": F.lit(1).cast("long")})
    numbered = with_next(counted, "customer_id", order, "changed_at", "valid_to").withColumn(
        "version", F.col("version").cast("int"))
    first_change = events.groupBy("customer_id").agg(F.min("changed_at").alias("_first"))
    base = customers.select(*STATE_COLUMNS).join(first_change, "customer_id", "left").select(
        *STATE_COLUMNS, F.lit(0).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("_first").alias("valid_to"))
    opened = numbered.where(F.col("op") == "upsert").select(
        *STATE_COLUMNS, "version", F.col("changed_at").alias("valid_from"), "valid_to")
    versions = base.unionByName(opened)
    return versions.select("customer_id", "version", "country", "signup_date", "email", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """The version of each customer valid at ``as_of``; deleted customers are absent."""
    t = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    valid = ((F.col("valid_from").isNull() | (F.col("valid_from") <= t))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    return history.where(valid).select("customer_id", "country", "signup_date", "email", "version")
