"""State tables maintained from the cleaning stream, one batch at a time.

Each consumer writes only what a batch changes; its view combines the
committed batches.  Lookups of earlier state are restricted to the keys the
batch touched (broadcast, since a micro-batch is bounded), so no batch
rescans or shuffles the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import cents, from_cents
from clientele.sources.batch_store import BatchStore
from clientele.streaming.transactions import Consumer



def _day_window(ts: str = "timestamp"):
    return F.window(F.col(ts), "1 day").start.alias("window_start")


class DailyCountrySpend(Consumer):
    """Tumbling one-day event-time windows per country; late rows update their window."""

    name = "daily_country_spend"

    def __init__(self, customers: DataFrame):
        self.countries = customers.select("customer_id", "country")

    def update(self, store: BatchStore, final_rows: DataFrame, batch: int, attempt: str) -> None:
        rows = final_rows.where(F.col("timestamp").isNotNull()).join(self.countries, "customer_id").select(
            _day_window(), "country", "customer_id", cents(F.col("amount_in_eur")).alias("_c"))
        partial = rows.groupBy("window_start", "country").agg(
            F.count(F.lit(1)).alias("transactions"), F.sum("_c").alias("cents"))
        store.write(partial, "dcs_partial", batch, attempt)
        # A customer may be written again by a later batch; the view counts each once.
        store.write(rows.select("window_start", "country", "customer_id").distinct(), "dcs_pairs", batch, attempt)

    def view(self, store: BatchStore) -> DataFrame:
        partial = store.read("dcs_partial")
        pairs = store.read("dcs_pairs")
        if partial is None:
            return store.spark.createDataFrame(
                [], "window_start timestamp_ntz, country string, transactions bigint, customers bigint, spend_eur double")
        sums = partial.groupBy("window_start", "country").agg(
            F.sum("transactions").alias("transactions"), F.sum("cents").alias("cents"))
        customers = pairs.distinct().groupBy("window_start", "country").agg(F.count(F.lit(1)).alias("customers"))
        return sums.join(customers, ["window_start", "country"], "left").select(
            "window_start", "country", "transactions", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            F.coalesce(from_cents(F.col("cents")), F.lit(0.0)).alias("spend_eur"))


class RunningRfm(Consumer):
    """Per-customer count, euro spend and first and last purchase, updated by every batch."""

    name = "running_rfm"

    def update(self, store: BatchStore, final_rows: DataFrame, batch: int, attempt: str) -> None:
        partial = final_rows.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("transaction_count"), F.sum(cents(F.col("amount_in_eur"))).alias("cents"),
            F.min("timestamp").alias("first_transaction_date"), F.max("timestamp").alias("last_transaction_date"))
        partial = store.write(partial, "rfm_partial", batch, attempt)
        earlier = store.read("rfm_partial", before=batch)
        touched = partial.select("customer_id")
        if earlier is not None:
            history = earlier.join(F.broadcast(touched), "customer_id", "left_semi").unionByName(partial)
        else:
            history = partial
        store.write(self._combine(history), "rfm_updates", batch, attempt)

    @staticmethod
    def _combine(partials: DataFrame) -> DataFrame:
        return partials.groupBy("customer_id").agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.coalesce(from_cents(F.sum("cents")), F.lit(0.0)).alias("total_spend"),
            F.min("first_transaction_date").alias("first_transaction_date"),
            F.max("last_transaction_date").alias("last_transaction_date"))

    def view(self, store: BatchStore) -> DataFrame:
        return self._combine(store.read("rfm_partial"))


SESSION_COLUMNS = ("customer_id", "session_start", "session_end", "transactions", "cents")


class Sessions(Consumer):
    """Shopping sessions: a customer's timed rows with gaps under ``gap_minutes`` share a session.

    A batch only revisits sessions that its rows can reach: those ending less
    than one gap before the customer's earliest new row.  Older sessions are
    separated from every new row by at least a gap and stay as they are.  The
    revisited sessions are retired and the re-merged ones added, so the view
    is every added session not retired since.
    """

    name = "sessions"

    def __init__(self, gap_minutes: int = 30):
        self.gap = gap_minutes

    @staticmethod
    def _not_retired(store: BatchStore, sessions: DataFrame, before: int | None = None) -> DataFrame:
        keys, retired = ["customer_id", "session_start", "added_batch"], store.read("sessions_retired", before=before)
        return sessions if retired is None else sessions.join(retired.select(*keys), keys, "left_anti")

    def update(self, store: BatchStore, final_rows: DataFrame, batch: int, attempt: str) -> None:
        new = final_rows.where(F.col("timestamp").isNotNull()).select(
            "customer_id", F.col("timestamp").alias("session_start"), F.col("timestamp").alias("session_end"),
            F.lit(1).cast("long").alias("transactions"), F.coalesce(cents(F.col("amount_in_eur")), F.lit(0)).alias("cents"),
            F.lit(None).cast("long").alias("added_batch"))
        reach = new.groupBy("customer_id").agg(
            (F.min("session_start") - F.expr(f"INTERVAL {self.gap} MINUTES")).alias("_from"))
        added = store.read("sessions_added", before=batch)
        if added is not None:
            # Sessions within reach are few.  Written first, they alone are compared with the retired ones;
            # within one query Spark would compare all sessions.
            near = added.join(F.broadcast(reach), "customer_id").where(F.col("session_end") >= F.col("_from"))
            near = store.write(near.select(*SESSION_COLUMNS, "added_batch"), "sessions_near", batch, attempt)
            near = store.write(self._not_retired(store, near, before=batch), "sessions_retired", batch, attempt)
            pieces = new.unionByName(near)
        else:
            pieces = new
        w = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
        reach_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.when(reach_end.isNull() | (F.col("session_start") >= reach_end + F.expr(f"INTERVAL {self.gap} MINUTES")),
                        1).otherwise(0)
        numbered = pieces.withColumn("_new", starts).withColumn(
            "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        merged = numbered.groupBy("customer_id", "_sid").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("transactions").alias("transactions"), F.sum("cents").alias("cents"))
        store.write(merged.select(*SESSION_COLUMNS, F.lit(batch).cast("long").alias("added_batch")),
                    "sessions_added", batch, attempt)

    def view(self, store: BatchStore) -> DataFrame:
        return self._not_retired(store, store.read("sessions_added")).select(
            "customer_id", "session_start", "session_end", "transactions", from_cents(F.col("cents")).alias("spend_eur"))
