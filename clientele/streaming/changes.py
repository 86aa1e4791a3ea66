"""The customer change feed applied as a stream of upserts and deletes.

Events arrive out of order.  Each batch keeps, per customer, its latest event
by (changed_at, change_id) and applies it only if it is newer than the event
already applied; re-delivered change ids are therefore applied once.  The
applied events are written batch by batch, and the table is the cleaned
customers merged with each customer's latest applied event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.operators.history import applicable_events, upsert_merge
from clientele.settings import LENIENT, Settings
from clientele.sources.batch_store import BatchStore

UPDATES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

EVENT_COLUMNS = ("customer_id", "op", "country", "signup_date", "email", "change_id", "changed_at")


def change_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 20) -> DataFrame:
    return spark.readStream.schema(UPDATES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


class CustomerChangeStream:
    def __init__(self, store_root: str, customers: DataFrame, settings: Settings = LENIENT):
        self.store_root = store_root
        self.customers = customers
        self.settings = settings

    def _latest(self, events: DataFrame) -> DataFrame:
        order = F.struct("changed_at", "change_id")
        return events.groupBy("customer_id").agg(F.max_by(F.struct(*EVENT_COLUMNS), order).alias("_e")).select("_e.*")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, self.store_root)
        if batch_id in store.committed():
            return
        latest = self._latest(applicable_events(batch_df, self.settings))
        applied = store.read("applied", before=batch_id)
        if applied is not None:
            touched = latest.select("customer_id")
            current = self._latest(applied.join(F.broadcast(touched), "customer_id", "left_semi"))
            newer = latest.join(current.select("customer_id", F.col("changed_at").alias("_at"),
                                               F.col("change_id").alias("_id")), "customer_id", "left")
            latest = newer.where(F.col("_at").isNull() | (F.struct("changed_at", "change_id") > F.struct("_at", "_id")))
            latest = latest.select(*EVENT_COLUMNS)
        attempt = store.new_attempt()
        store.write(latest, "applied", batch_id, attempt)
        store.commit(batch_id, attempt)

    def start(self, source: DataFrame, checkpoint: str):
        return (source.writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def table(self, spark: SparkSession) -> DataFrame:
        """The customer table after every committed batch."""
        applied = BatchStore(spark, self.store_root).read("applied")
        if applied is None:
            return self.customers.select("customer_id", "country", "signup_date", "email",
                                         F.lit(None).cast("long").alias("last_change_id"))
        return upsert_merge(self.customers, self._latest(applied))
