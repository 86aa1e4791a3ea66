"""The feature table per person, where one person may have several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.plans.feature_job import build_features
from clientele.runtime import staged
from clientele.schemas import FEATURE_COLUMNS
from clientele.settings import DEFAULT, Settings
from clientele.sources.sinks import commit_run, new_run_id, write_table

PERSON_FEATURES = "person_features"


def write_person_features(customers: DataFrame, final_txn: DataFrame, clusters: DataFrame, output_dir: str,
                          settings: Settings = DEFAULT) -> str:
    """Writes the features of each person with final transactions and returns the id of the committed run.

    ``clusters`` names the customer ids of one person (customer_id, cluster_id); any other id is a person of its own.  Email, country
    and signup date are those of the person's first id with a transaction.
    """
    person = F.coalesce("cluster_id", "customer_id")
    owned = staged(final_txn.join(clusters.select("customer_id", "cluster_id"), "customer_id", "left")
                   .withColumn("person_id", person).drop("cluster_id"), "transactions-by-person")
    ids = staged(owned.groupBy("person_id").agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids")), "ids-by-person")
    first = ids.select("person_id", F.col("customer_ids")[0].alias("customer_id")).join(customers, "customer_id")
    as_customer = lambda t: t.drop("customer_id").withColumnRenamed("person_id", "customer_id")
    features, _ = build_features(as_customer(first), as_customer(owned), settings)
    table = features.withColumnRenamed("customer_id", "person_id").join(ids, "person_id")
    run_id = new_run_id()
    write_table(table.select("person_id", "customer_ids", *FEATURE_COLUMNS[1:]), output_dir, PERSON_FEATURES, run_id, fmt="parquet")
    commit_run(customers.sparkSession, output_dir, run_id)
    features.unpersist()
    return run_id
