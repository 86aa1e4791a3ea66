"""Exact duplicates by a tree merge of digest runs, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.runtime import staged

_DIGEST = ["text_sha256", "size", "check"]


def duplicate_groups(docs: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical byte by byte; null counts as empty.  Of equal texts
    the row with the largest doc_id is kept (every row that has it, if rows are repeated).

    Documents are dealt to ``runs`` runs.  Each run is reduced to one entry per digest, then
    ``fan_in`` neighbouring runs are merged at a time until one is left.  However many
    copies a text has, an entry of a merge has at most ``fan_in`` parts.  An entry is equal
    to another only if SHA-256, length and a second hash of the text all agree; this is verified
    in every merge.
    """
    text = F.coalesce("text", F.lit(""))
    digests = staged(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("size"),
                                 F.xxhash64(text).alias("check")), "digests")
    merged = digests.select(*_DIGEST, F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
                            F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    left = runs
    while True:
        merged = merged.groupBy("run", *_DIGEST).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        if left <= 1:
            break
        left = -(-left // fan_in)
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in))
    groups = staged(merged.drop("run"), "duplicate-groups")
    return digests.join(groups, _DIGEST).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
