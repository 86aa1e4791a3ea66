"""Distances between distributions against plain loops, and planted faults among ordinary days."""

import random
from datetime import datetime, timedelta

import pytest

from clientele.operators.drift import landing_day_drift

SCHEMA = "ingested_at timestamp_ntz, amount double, currency string, category string"


def order(v):
    return (v is not None, v != v, 0 if v is None or v != v else v)


def test_distances_equal_plain_loops_and_faults_are_flagged(spark):
    # Made-up landing days; one sends amounts in cents, another no categories.
    r, rows = random.Random(2), []
    for day in range(8):
        for _ in range(r.randrange(150, 250)):
            amount = r.choice([None, float("nan"), *[round(r.lognormvariate(3, 1), 1) for _ in range(20)]])
            rows.append((datetime(2024, 3, 1, r.randrange(24)) + timedelta(day), amount and amount * (100 if day == 3 else 1),
                         r.choice(["EUR", "eur", "SEK ", "", None, "ø", "𝄞", "￮"]), None if day == 5 else r.choice("abc")))
    rows.append((datetime(2024, 4, 1), 5.0, "EUR", "a"))
    found = {(x.day, x.column_name): x for x in landing_day_drift(spark.createDataFrame(rows, SCHEMA), parts=5).collect()}
    days = {x[0].date() for x in rows}
    assert len(found) == 3 * len(days)
    for i, column in enumerate(("amount", "currency", "category"), 1):
        everything = [order(x[i]) for x in rows]
        for day in days:
            own = [order(x[i]) for x in rows if x[0].date() == day]
            distance = max(abs(sum(o <= v for o in own) / len(own) - sum(o <= v for o in everything) / len(everything)) for v in set(everything))
            assert found[day, column].rows == len(own) and found[day, column].distance == pytest.approx(distance)
    assert {(d.day, c) for (d, c), x in found.items() if x.drifted} == {(4, "amount"), (6, "category")}


def test_no_rows_no_days(spark):
    assert not landing_day_drift(spark.createDataFrame([], SCHEMA)).collect()
