"""Estimates from daily summaries against exact counts, and features per person against renamed customers."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from clientele.operators import periods
from clientele.plans import catalog


def test_periods_from_daily_summaries(spark, sf0001):
    rows = [r for r in catalog.final_transactions(spark, sf0001).collect() if r.timestamp]
    days = defaultdict(list)
    for r in rows:
        days[r.timestamp.date()].append(r)
    wanted = {}
    for day in days:
        for n in (7, 30):
            wanted[f"{n} days", day] = [r for i in range(n) for r in days.get(day - timedelta(i), [])]
        end = (day.replace(day=28) + timedelta(4)).replace(day=1) - timedelta(1)
        wanted.setdefault(("month", end), []).extend(days[day])
    found = {(r.period, r.period_end): r for r in catalog.active_customers_by_period(spark, sf0001).collect()}
    assert set(found) == set(wanted)
    for key, some in wanted.items():
        exact, amounts = len({r.customer_id for r in some}), [r.amount_in_eur for r in some if r.amount_in_eur is not None]
        assert abs(found[key].customers_approx - exact) <= 0.05 * exact + 2
        median = found[key].median_eur_approx
        assert (median is None) == (not amounts)
        assert not amounts or min(sum(a <= median for a in amounts), sum(a >= median for a in amounts)) >= 0.48 * len(amounts)


def test_a_period_without_amounts_has_no_median(spark):
    rows = spark.createDataFrame([(1, datetime(2024, 2, 1), None), (2, None, 5.0)], "customer_id long, timestamp timestamp_ntz, amount_in_eur double")
    found = periods.active_customers(periods.daily_summaries(rows)).collect()
    assert len(found) == 3 and all(r.customers_approx == 1 and r.median_eur_approx is None for r in found)
    assert not periods.active_customers(periods.daily_summaries(rows.limit(0))).collect()
