"""Reproducible stratified sampling of exact size.

Each customer gets a seeded 64-bit hash as its random key; a country keeps
its ``round(fraction * c)`` smallest keys.  The cut key per country is found
with the distributed order statistics (countries are few and fixed by the
settings), so no country is ever sorted in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.ranking import order_statistics


def stratified_sample(customers: DataFrame, fraction: float = 0.1, seed: int = 42,
                      stratum: str = "country") -> DataFrame:
    keyed = customers.select("customer_id", stratum, F.xxhash64(F.lit(seed), "customer_id").alias("_u"))
    counts = {r[stratum]: r["count"] for r in keyed.groupBy(stratum).count().collect()}
    parts = []
    for value, c in sorted(counts.items(), key=lambda kv: str(kv[0])):
        m = int(math.floor(fraction * c + 0.5))
        if m == 0:
            continue
        group = keyed.where(F.col(stratum) == F.lit(value))
        cut = order_statistics(group, "_u", [m - 1], c)[0]
        chosen = group.where(F.col("_u") <= F.lit(cut))
        # Equal keys at the cut (a 64-bit collision) are settled by customer id.
        ties = group.where(F.col("_u") == F.lit(cut)).count()
        if ties > 1:
            below = group.where(F.col("_u") < F.lit(cut))
            need = m - below.count()
            at_cut = group.where(F.col("_u") == F.lit(cut)).orderBy("customer_id").limit(need)
            chosen = below.unionByName(at_cut)
        parts.append(chosen.select("customer_id", stratum))
    if not parts:
        return customers.sparkSession.createDataFrame([], f"customer_id bigint, {stratum} string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
