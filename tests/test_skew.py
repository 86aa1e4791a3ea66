"""The skew-safe sequence operators agree with plain per-customer windows.

Forcing every customer to count as hot splits each history into many time
buckets, so the cross-bucket patching is exercised on every row.
"""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clientele.operators.sequences import hot_keys, with_previous, with_running_totals


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(5)
    base = datetime(2024, 1, 1)
    rows = []
    for tid in range(3000):
        cust = 1 if rnd.random() < 0.4 else rnd.randint(2, 60)
        ts = None if rnd.random() < 0.03 else base + timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        rows.append((tid, cust, ts, rnd.choice([None, rnd.randint(1, 500)])))
    return spark.createDataFrame(rows, "tid bigint, cust bigint, ts timestamp_ntz, v bigint").repartition(5)


def test_hot_keys_are_bounded(events):
    assert hot_keys(events, "cust", max_keys=3, min_rows=1) == hot_keys(events, "cust", min_rows=500) == [1]
    assert len(hot_keys(events, "cust", min_rows=1)) == 60 and not hot_keys(events, "cust")


@pytest.mark.parametrize("min_rows,width", [(10_000, 3600), (1, 600), (500, 86400)])
def test_previous_matches_lag(events, min_rows, width):
    got = with_previous(events, "cust", ["ts", "tid"], "ts", "prev", min_rows=min_rows, width_seconds=width)
    w = Window.partitionBy("cust").orderBy("ts", "tid")
    want = events.withColumn("prev", F.lag("ts").over(w))
    assert sorted(got.select("tid", "prev").collect()) == sorted(want.select("tid", "prev").collect())


@pytest.mark.parametrize("peers", [False, True])
def test_running_totals_match_window(events, peers):
    got = with_running_totals(events, "cust", ["ts", "tid"] if not peers else ["ts"], {"s": F.col("v"), "n": F.lit(1)},
                              peers=peers, min_rows=1, width_seconds=900)
    w = Window.partitionBy("cust").orderBy(*(["ts", "tid"] if not peers else ["ts"]))
    frame = (w.rangeBetween if peers else w.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    want = events.select("tid", F.coalesce(F.sum("v").over(frame), F.lit(0)).alias("s"),
                         F.count(F.lit(1)).over(frame).alias("n"))
    assert sorted(got.select("tid", "s", "n").collect()) == sorted(want.collect())


@pytest.mark.parametrize("min_rows,width", [(10_000, 3600), (1, 600)])
def test_next_matches_lead(events, min_rows, width):
    from clientele.operators.sequences import with_next

    got = with_next(events, "cust", ["ts", "tid"], "ts", "nxt", min_rows=min_rows, width_seconds=width)
    w = Window.partitionBy("cust").orderBy("ts", "tid")
    want = events.withColumn("nxt", F.lead("ts").over(w))
    assert sorted(got.select("tid", "nxt").collect()) == sorted(want.select("tid", "nxt").collect())
