"""Mixing sources to target weights, in DataFrame operations only.

Documents are counted in cells (one for each combination of source, language and topic).
Iterative proportional fitting scales the cells' tokens in turn until their sums by source, by language
and by topic all meet the targets; each document is then drawn with the probability of its cell.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.runtime import staged

MARGINS = ("source", "lang", "topic")

#: Coarse topic of a text by the signs it contains.
TOPIC = """CASE WHEN text IS NULL OR text = '' THEN 'none' WHEN contains(text, '@') THEN 'contacts'
WHEN contains(text, 'icense') THEN 'legal' WHEN contains(text, '|') OR contains(text, '#') THEN 'markup' ELSE 'prose' END"""


def _within_reach(sums: DataFrame, wanted: float) -> DataFrame:
    """``sums`` (sum, part) with ``target``: ``wanted`` in proportion to the parts, but nothing gets more than its sum.

    What some can't give is handed on to the others, until all of it is placed.
    """
    scale, before = 0.0, None
    while scale != before:
        full = F.col("sum") <= F.lit(scale) * F.col("part")
        given, parts = sums.agg(F.sum(F.when(full, F.col("sum"))), F.sum(F.when(~full, F.col("part")))).first()
        before, scale = scale, max(scale, (wanted - (given or 0.0)) / parts) if parts else scale
    return sums.withColumn("target", F.least("sum", F.lit(scale) * F.col("part")))


def calibrate(cells: DataFrame, share: float, temper: float, targets: Mapping[str, Mapping[str, float]],
              margins=MARGINS, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` (the margins' columns and tokens) with ``weight``: the tokens to draw from each cell.

    Weights add up to ``share`` of all tokens.  By each margin they are in proportion to the stated
    ``targets``, or without these to the tokens to the power ``temper``.  No cell gives more than it
    has: where a value of a margin can't reach its target, it gives all and the others' targets make up for it.
    Ends when no weight moves by more than ``tolerance`` of itself any more.
    """
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    state = cells.withColumn("weight", F.col("tokens") * F.lit(share))
    for m in margins:
        sums = cells.groupBy(m).agg(F.sum("tokens").cast("double").alias("sum"))
        if m in targets:
            stated = spark.createDataFrame([(k, float(v)) for k, v in targets[m].items()], f"{m} string, part double")
            sums = sums.join(stated, m, "left").fillna(0.0, "part")
        else:
            sums = sums.withColumn("part", F.pow("sum", F.lit(temper)))
        target = _within_reach(staged(sums, "margin"), share * total)
        state = state.join(target.select(m, F.col("target").alias(f"target_{m}")), m)
    state = staged(state, "mixture")
    moved = None
    while moved is None or moved > tolerance:
        before, state = state, state.withColumn("before", F.col("weight"))
        for m in margins:
            sums = state.groupBy(m).agg(F.sum("weight").alias("sum"))
            state = state.join(sums, m).withColumn("weight", F.least(
                F.col("tokens").cast("double"), F.coalesce(F.expr(f"weight * try_divide(target_{m}, sum)"), F.lit(0.0)))).drop("sum")
        state = staged(state, "mixture")
        moved = state.agg(F.max(F.expr("try_divide(abs(weight - before), greatest(before, 1D))"))).first()[0] or 0.0
        state = state.drop("before")
    return state.select(*margins, "tokens", "weight")


def mix_sources(docs: DataFrame, share: float = 0.8, temper: float = 0.8,
                targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """Every document of ``docs`` (doc_id, text, source, lang) with the chance to be drawn, and whether it is.

    Returns doc_id, source, lang, topic, tokens, probability and drawn.  A missing source or language is
    a value of its own ("none").  Texts without words have no tokens to give and are never drawn.
    Draws depend on doc_id and ``seed`` alone, so a repeated task draws the same documents.
    """
    rows = staged(docs.select(
        "doc_id", *[F.coalesce(c, F.lit("none")).alias(c) for c in ("source", "lang")], F.expr(TOPIC).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens")), "tokens")
    cells = staged(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = calibrate(cells, share, temper, targets or {})
    chance = weights.select(*MARGINS, F.coalesce(F.expr("try_divide(weight, tokens)"), F.lit(0.0)).alias("probability"))
    draw = F.expr(f"shiftrightunsigned(xxhash64(doc_id, {int(seed)}), 11) / double(9007199254740992)")
    return rows.join(chance, list(MARGINS)).withColumn("probability", F.expr("IF(tokens > 0, probability, 0D)")).select(
        "doc_id", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("drawn"))
