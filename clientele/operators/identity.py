"""Customer ids linked through shared email addresses (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.components import connected_components


def email_links(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """(customer_id, email) pairs from cleaned rows and upsert events, trimmed and lower-cased."""
    norm = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    a = customers.select("customer_id", norm.alias("email"))
    b = updates.where((F.col("op") == "upsert") & F.col("customer_id").isNotNull()).select("customer_id", norm.alias("email"))
    return a.unionByName(b).where(F.col("email").isNotNull() & (F.col("email") != "")).distinct()


def connected_ids(links: DataFrame) -> DataFrame:
    """customer_id -> smallest id reachable through shared emails (ids with an email only).

    Per email, every id is linked to the smallest one, so a widely shared address adds one link an id.
    """
    lowest = links.groupBy("email").agg(F.min("customer_id").alias("low"))
    found = connected_components(links.join(lowest, "email"), "customer_id", "low")
    return found.select(F.col("node").alias("customer_id"), F.col("component").alias("label"))


def identity_clusters(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids in clusters of at least two, with the smallest id as cluster_id and the cluster size."""
    labels = connected_ids(email_links(customers, updates))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))
