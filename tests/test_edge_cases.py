"""Edge cases of cleaning, conversion and flags, with hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clientele.functions import round2
from clientele.operators import quality
from clientele.operators.cleaning import clean_customers, clean_transactions
from clientele.operators.currency import final_transactions
from clientele.operators.features import customer_rfm
from clientele.operators.ranking import nearest_rank, order_statistics
from clientele.plans.etl import run_etl
from clientele.settings import DEFAULT, LENIENT
from tests.fixtures import customers_df, txn_df

CUST = [(1, "SE", "2023-01-01", "a@example.com"), (2, "SE", "2023-01-01", "b@example.com")]


@pytest.mark.parametrize("n,expected", [(1, 1), (2, 2), (3, 3), (4, 3), (5, 4), (10, 8)])
def test_nearest_rank_threshold(spark, n, expected):
    df = spark.createDataFrame([(float(i),) for i in range(1, n + 1)], "total_spend double")
    assert order_statistics(df, "total_spend", [nearest_rank(n, 0.8)])[0] == expected


def test_order_statistics_match_sorting(spark):
    values = [float((i * 7919) % 1000) / 7 for i in range(5000)] + [3.0] * 700
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    ranks = [0, 1, 2499, 4321, len(values) - 1]
    assert order_statistics(df, "v", ranks, accuracy=100) == [sorted(values)[r] for r in ranks]


def test_null_timestamp_kept_and_adds_no_gap(spark):
    rows = [(1, 1, 10.0, "EUR", "2024-01-01 10:00:00", "a"), (2, 1, 10.0, "EUR", None, "a"),
            (3, 1, 10.0, "EUR", "2024-01-03 10:00:00", "a"), (4, 1, 10.0, "EUR", "2024-01-03 10:00:00", "a")]
    final = final_transactions(clean_transactions(txn_df(spark, rows)), clean_customers(customers_df(spark, CUST)))
    r = customer_rfm(final, LENIENT).first()
    assert r["transaction_count"] == 4
    assert r["mean_interevent_days"] == 1.0  # gaps 2 and 0
    assert r["total_spend"] == 40.0


def test_tiny_and_half_cent_amounts(spark):
    rows = [(1, 1, 0.004, "EUR", "2024-01-01 10:00:00", "a"), (2, 1, 0.125, "EUR", "2024-01-01 11:00:00", "a")]
    final = final_transactions(clean_transactions(txn_df(spark, rows)), clean_customers(customers_df(spark, CUST)))
    eur = {r["transaction_id"]: r["amount_in_eur"] for r in final.collect()}
    assert eur == {1: 0.0, 2: 0.13}
    half_even = spark.range(1).select(round2(F.lit(0.125), half_even=True).alias("x")).first()["x"]
    assert half_even == 0.12


def test_nan_amount_passes_and_does_not_crash(spark):
    rows = [(1, 1, float("nan"), "EUR", "2024-01-01 10:00:00", "a"), (2, 1, 5.0, "EUR", "2024-01-02 10:00:00", "a")]
    final = final_transactions(clean_transactions(txn_df(spark, rows)), clean_customers(customers_df(spark, CUST)))
    assert final.count() == 2
    r = customer_rfm(final, LENIENT).first()
    assert r["transaction_count"] == 2


def test_inference_off_keeps_missing_currency(spark):
    rows = [(1, 1, 10.0, None, "2024-01-01 10:00:00", "a")]
    s = LENIENT.with_(infer_missing_currency=False)
    final = final_transactions(clean_transactions(txn_df(spark, rows)), clean_customers(customers_df(spark, CUST)), s)
    r = final.first()
    assert r["currency"] == "NA" and r["amount_in_eur"] is None


def test_reference_date_before_last_transaction_gives_negative_recency(spark):
    rows = [(1, 1, 10.0, "EUR", "2024-01-10 10:00:00", "a")]
    s = LENIENT.with_(reference_date=date(2024, 1, 1))
    final = final_transactions(clean_transactions(txn_df(spark, rows)), clean_customers(customers_df(spark, CUST)))
    assert customer_rfm(final, s).first()["days_since_last_transaction"] == -9


def test_three_null_ids_count_two_duplicates(spark):
    rows = [(None, "SE", None, None)] * 3 + [(1, "SE", None, None)]
    raw = customers_df(spark, rows)
    assert quality.customer_audit(raw, clean_customers(raw)).first()["duplicate_ids"] == 2


def test_keep_first_across_files(spark):
    a = customers_df(spark, [(1, "SE", None, "first@example.com")], source="crm/a.csv")
    b = customers_df(spark, [(1, "DK", None, "second@example.com")], source="crm/b.csv")
    both = b.unionByName(a).repartition(4)
    assert clean_customers(both).first()["email"] == "first@example.com"


def test_later_valid_copy_wins_over_earlier_invalid(spark):
    rows = [(1, 1, -5.0, "EUR", "2024-01-01 10:00:00", "a"), (1, 1, 7.0, "EUR", "2024-01-02 10:00:00", "a")]
    assert clean_transactions(txn_df(spark, rows)).first()["amount"] == 7.0


def test_parsing_rules(spark):
    rows = [(1, 1, 1.0, "EUR", ts, "a") for ts in
            ["2024-3-31 2:30:0", "2024-02-30 12:00:00", "2024-01-05T10:00:00", "05/01/2024 10:00", ""]]
    rows = [(i + 1, *r[1:]) for i, r in enumerate(rows)]
    got = {r["transaction_id"]: r["timestamp"] for r in clean_transactions(txn_df(spark, rows)).collect()}
    assert got == {1: datetime(2024, 3, 31, 2, 30), 2: None, 3: None, 4: None, 5: None}


def test_strict_mode_fails_before_writing(spark, tmp_path):
    raw_c = customers_df(spark, [(1, "SE", "2023/05/01", None)])
    raw_t = txn_df(spark, [(1, 1, 5.0, "EUR", "2024-01-01 10:00:00", "a")])
    with pytest.raises(quality.StrictParseError):
        run_etl(raw_c, raw_t, str(tmp_path / "out"), DEFAULT)
    assert not (tmp_path / "out").exists()
