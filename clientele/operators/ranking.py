"""Exact order statistics without sorting a whole column in one task.

``percentile_approx`` (a mergeable sketch, partially aggregated per
partition) brackets each wanted rank with a guaranteed rank error of
``n / accuracy``.  Two counts check that the bracket holds the rank, and only
the distinct values inside the bracket -- a small fraction of the column --
are ordered to pick the exact value.  Any number of columns and ranks share
the same three jobs (bracket, check, pick); only scalars reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def nearest_rank(n: int, q: float) -> int:
    """Zero-based index of the 'nearest' quantile: floor((n - 1) * q + 0.5)."""
    return int(math.floor((n - 1) * q + 0.5))


def order_statistics_of(df: DataFrame, wanted: Mapping[str, Sequence[int]],
                        counts: Mapping[str, int] | None = None, accuracy: int = ACCURACY) -> dict[str, list]:
    """For each column, the values at the given zero-based ranks of its non-null values sorted ascending."""
    cols = list(wanted)
    vals = df.select(*[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if counts is None or any(c not in counts for c in cols):
            row = vals.agg(*[F.count(f"v{i}").alias(f"n{i}") for i in range(len(cols))]).first()
            counts = {c: row[f"n{i}"] for i, c in enumerate(cols)}
        found = _select(vals, cols, wanted, counts, accuracy)
    finally:
        vals.unpersist()
    out = {}
    for i, c in enumerate(cols):
        values = [found.get((i, int(r))) for r in wanted[c]]
        out[c] = values
    return out


def _select(vals: DataFrame, cols: list[str], wanted, counts, accuracy) -> dict:
    pending = []
    for i, c in enumerate(cols):
        n = counts[c]
        for r in sorted({int(r) for r in wanted[c]}):
            if not 0 <= r < n:
                raise ValueError(f"rank {r} outside [0, {n}) for {c}")
            pending.append((i, r))
    found: dict = {}
    eps = 2.0 / accuracy
    while pending:
        probs: dict[int, list[float]] = {}
        for i, r in pending:
            n = counts[cols[i]]
            probs.setdefault(i, []).extend([max(0.0, r / n - eps), min(1.0, (r + 1) / n + eps)])
        q = vals.agg(*[F.percentile_approx(f"v{i}", p, accuracy).alias(f"q{i}") for i, p in probs.items()]).first()
        brackets, seen = {}, {}
        for i, r in pending:
            k = seen.get(i, 0)
            brackets[(i, r)] = (q[f"q{i}"][2 * k], q[f"q{i}"][2 * k + 1])
            seen[i] = k + 1
        checks = []
        for j, (i, r) in enumerate(pending):
            lo, hi = brackets[(i, r)]
            checks += [F.count_if(F.col(f"v{i}") < F.lit(lo)).alias(f"b{j}"),
                       F.count_if(F.col(f"v{i}") <= F.lit(hi)).alias(f"u{j}")]
        c = vals.agg(*checks).first()
        picks, retry = {}, []
        for j, (i, r) in enumerate(pending):
            lo, hi = brackets[(i, r)]
            below, upto = c[f"b{j}"], c[f"u{j}"]
            if not below <= r < upto:
                retry.append((i, r))
            elif lo == hi:
                found[(i, r)] = lo
            else:
                picks[(i, r)] = (lo, hi, r - below)
        found.update(_pick_in_brackets(vals, picks))
        pending = retry
        eps *= 4
    return found


def _pick_in_brackets(vals: DataFrame, picks: dict) -> dict:
    """For each (column, rank), the value at its offset among the sorted values of its bracket.

    Columns of one type share a job; values keep their own type (no rounding of
    large integers through doubles).
    """
    by_type: dict[str, list] = {}
    for key in picks:
        by_type.setdefault(vals.schema[f"v{key[0]}"].dataType.simpleString(), []).append(key)
    found = {}
    for keys in by_type.values():
        members = F.array(*[
            F.when((F.col(f"v{i}") >= F.lit(picks[(i, r)][0])) & (F.col(f"v{i}") <= F.lit(picks[(i, r)][1])),
                   F.struct(F.lit(k).alias("k"), F.col(f"v{i}").alias("v")))
            for k, (i, r) in enumerate(keys)])
        tagged = vals.select(F.explode(F.filter(members, lambda m: m.isNotNull())).alias("m")).select("m.k", "m.v")
        counted = tagged.groupBy("k", "v").count()
        offsets = F.element_at(F.array(*[F.lit(picks[key][2]) for key in keys]), F.col("k") + 1)
        cum = F.sum("count").over(Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
        chosen = counted.withColumn("_cum", cum).where(F.col("_cum") > offsets).groupBy("k").agg(
            F.min("v").alias("v"))
        found.update({keys[row["k"]]: row["v"] for row in chosen.collect()})
    return found


def order_statistics(df: DataFrame, col: str, ranks: Sequence[int], n: int | None = None,
                     accuracy: int = ACCURACY) -> list:
    """Values at zero-based ``ranks`` of the non-null values of ``col`` sorted ascending."""
    if not ranks:
        return []
    counts = None if n is None else {col: n}
    if n == 0:
        return [None for _ in ranks]
    return order_statistics_of(df, {col: list(ranks)}, counts, accuracy)[col]


def medians(df: DataFrame, cols: Sequence[str], counts: Mapping[str, int] | None = None) -> dict[str, float | None]:
    """Exact medians of several columns (the mean of the two middle values for an even count)."""
    if counts is None:
        row = df.agg(*[F.count(c).alias(c) for c in cols]).first()
        counts = {c: row[c] for c in cols}
    wanted = {c: [(counts[c] - 1) // 2, counts[c] // 2] for c in cols if counts[c]}
    got = order_statistics_of(df, wanted, counts) if wanted else {}
    return {c: (float(got[c][0]) + float(got[c][1])) / 2.0 if c in got else None for c in cols}


def median(df: DataFrame, col: str, n: int | None = None) -> float | None:
    """Exact median; the mean of the two middle values for an even count."""
    return medians(df, [col], None if n is None else {col: n})[col]


def quantile_nearest(df: DataFrame, col: str, q: float, n: int | None = None):
    """Value at the 'nearest' rank floor((n - 1) * q + 0.5); None for no values."""
    if n is None:
        n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    return order_statistics(df, col, [nearest_rank(n, q)], n)[0]
