"""Category pairs bought by the same customers, with support and lift.

Customers with equal sets of categories are counted first, so pairs are formed once for each
different set and not once for each customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_affinity_pairs(final_txn: DataFrame, min_support: float = 0.01) -> DataFrame:
    """One row per pair of categories held together by a customer.

    Only categories held by at least ``min_support`` of the customers take part, which bounds
    the size of a set.
    """
    holdings = final_txn.select("customer_id", "category").distinct()
    everyone = final_txn.agg(F.count_distinct("customer_id").alias("n"))
    kept = (holdings.groupBy("category").agg(F.count("*").alias("holders"))
            .crossJoin(F.broadcast(everyone)).where(F.col("holders") >= F.col("n") * F.lit(min_support)))  # one row
    sets = (holdings.join(kept.select("category"), "category").groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("category")).alias("held"))
            .groupBy("held").agg(F.count("*").alias("customers")))
    pairs = (sets.select("held", "customers", F.posexplode("held").alias("place", "category_a"))
             .select("customers", "category_a", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("customers").alias("customers_both")))
    a = kept.select(F.col("category").alias("category_a"), F.col("holders").alias("customers_a"), "n")
    b = kept.select(F.col("category").alias("category_b"), F.col("holders").alias("customers_b"))
    lift = F.col("customers_both") * F.col("n") / (F.col("customers_a") * F.col("customers_b"))
    return pairs.join(a, "category_a").join(b, "category_b").select(
        "category_a", "category_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
