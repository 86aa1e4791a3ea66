"""The golden fixture: ten customer rows and fourteen transaction rows with known results."""

from datetime import date, datetime

import pytest

from clientele.operators import quality
from clientele.operators.cleaning import clean_customers, clean_transactions
from clientele.operators.currency import final_transactions, infer_currency
from clientele.operators.features import customer_rfm
from clientele.settings import LENIENT
from tests.fixtures import customers_df, txn_df


@pytest.fixture(scope="module")
def golden(spark):
    raw_c, raw_t = customers_df(spark), txn_df(spark)
    cust = clean_customers(raw_c, LENIENT)
    txn = clean_transactions(raw_t)
    return raw_c, raw_t, cust, txn, final_transactions(txn, cust, LENIENT)


def test_clean_customers(golden):
    rows = {r["customer_id"]: r for r in golden[2].collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1]["country"] == "DK" and rows[1]["email"] == "ana@example.com"
    assert rows[1]["signup_date"] == date(2023, 1, 15)
    assert rows[2]["email"] == "bo@example.com" and rows[2]["country"] == "SE"
    assert rows[3]["country"] == "FI" and rows[3]["email"] is None
    assert rows[5]["signup_date"] is None


def test_final_transactions(golden):
    rows = {r["transaction_id"]: r for r in golden[4].collect()}
    assert sorted(rows) == [10, 11, 12, 20, 21, 30, 40]
    expected = {10: ("DKK", "food", 13.4), 11: ("DKK", "food", 26.8), 12: ("EUR", "NA", 50.0),
                20: ("SEK", "books", 94.0), 21: ("USD", "toys", None), 30: ("EUR", "na", 80.0),
                40: ("USD", "NA", None)}
    for tid, (cur, cat, eur) in expected.items():
        assert (rows[tid]["currency"], rows[tid]["category"], rows[tid]["amount_in_eur"]) == (cur, cat, eur), tid
    assert rows[12]["amount"] == 50.0 and rows[20]["amount"] == 1000.0
    assert rows[30]["timestamp"] == datetime(2024, 3, 31, 2, 30)


def test_reports(golden):
    raw_c, raw_t, cust, txn, final = golden
    inferred = infer_currency(txn, cust, LENIENT)
    assert tuple(quality.customer_audit(raw_c, cust).first()) == (10, 2, 5, 5, 50.0)
    assert tuple(quality.transaction_audit(raw_t, txn).first()) == (14, 2, 8, 6, 42.9)
    p = quality.customer_profile(cust).first()
    assert (p["total_customers"], p["countries"], p["null_emails"], p["duplicate_emails"]) == (5, ["DK", "FI", "NO", "SE"], 2, 2)
    assert (p["signup_min"], p["signup_max"]) == (date(2023, 1, 15), date(2023, 4, 1))
    t = quality.transaction_profile(txn, inferred).collect()
    before = [r for r in t if r["stage"] == "before_inference"][0]
    assert (before["total_transactions"], before["unique_customers"], before["na_currency_count"],
            before["na_category_count"]) == (8, 5, 3, 2)
    assert tuple(quality.amount_stats(txn).first()) == (10.0, 1000.0, 186.88, 65.0)
    assert tuple(quality.inference_audit(txn, inferred).first()) == (3, 1, 2)
    assert tuple(quality.orphan_audit(inferred, cust, raw_t, final).first()) == (1, 7, 7)
    dist = {r["country"]: r["len"] for r in quality.country_distribution(cust).collect()}
    assert dist == {"DK": 1, "FI": 1, "NO": 1, "SE": 2}
