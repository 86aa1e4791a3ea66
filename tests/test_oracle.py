"""Every analysis with a reference statement, compared row by row with DuckDB.

Runs over the smallest scale and over the odd tables (nulls, repeated rows,
repeated keys).
"""

import os

import pytest

from clientele.plans import catalog, oracle
from tests.support import compare

MONEY = ("total_spend", "avg_transaction_amount", "std_transaction_amount", "amount_in_eur", "threshold",
         "spend_eur", "running_spend_eur", "spend_30d_eur", "spend_2023", "spend_2024", "refund_amount",
         "amount_in_eur_dated", "spend_mean", "spend_median", "amount_mean")
KEYS = {
    "monthly_spend_rollup": ["level", "country", "month"],
    "currency_distribution": ["stage", "currency"],
    "transaction_profile": ["stage"],
    "txn_quarantine": ["source_file", "line_no", "transaction_id", "reason"],
}
BATCH_QUERIES = sorted(n for n in oracle.STATEMENTS if hasattr(catalog, n) and not n.startswith("stream_"))


def _scales():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("root", _scales(), ids=os.path.basename)
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, root, name):
    df = getattr(catalog, name)(spark, root)
    compare(df, root, oracle.statement(name), key=KEYS.get(name), money_cols=MONEY, max_money_diffs=3)
