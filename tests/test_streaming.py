"""Streams over small landing folders built here agree with the batch cleaning."""

import os
import time
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clientele.operators.cleaning import clean_customers, clean_transactions
from clientele.operators.currency import final_transactions
from clientele.operators.history import applicable_events, upsert_merge
from clientele.settings import LENIENT
from clientele.streaming.changes import CustomerChangeStream, change_stream, UPDATES_SCHEMA
from tests.fixtures import CUSTOMER_SCHEMA, TXN_SCHEMA

# Made-up landing rows: 6 landing files arriving hourly; ids repeat across files,
# an invalid copy lands before a valid one, one copy arrives weeks late.
BASE = datetime(2024, 3, 1, 8, 0)


def _landing_rows():
    rows = []
    files = [
        [(1, 1, 10.0, "eur", "2024-03-01 07:00:00", "Food"), (2, 1, -3.0, "EUR", "2024-03-01 07:10:00", "food"),
         (3, 2, 20.0, None, "2024-03-01 07:20:00", "")],
        [(2, 1, 30.0, "EUR", "2024-03-01 07:25:00", "food"), (4, 2, 5.5, "SEK", "2024-03-01 08:30:00", "toys"),
         (5, 9, 1.0, "EUR", "2024-03-01 08:31:00", "x")],
        [(1, 1, 99.0, "EUR", "2024-03-01 09:00:00", "late copy"), (6, 1, 12.5, "EUR", "2024-03-01 07:40:00", "food")],
        [(7, 2, 7.0, "DKK", "bad", "toys"), (8, 1, 1.0, "EUR", "2024-03-01 08:05:00", "food")],
        [(9, 2, 3.0, "EUR", "2024-03-01 08:45:00", "toys"), (None, 2, 3.0, "EUR", "2024-03-01 08:45:00", "toys")],
        [(3, 2, 21.0, "EUR", "2024-03-01 07:20:00", ""), (10, 1, 4.0, "eur", "2024-02-01 10:00:00", "food")],
    ]
    for f, recs in enumerate(files):
        arrival = BASE + timedelta(hours=f)
        rows += [(*r, f"pos/f{f}.csv", i + 2, arrival) for i, r in enumerate(recs)]
    return rows


ARROW_TXN = pa.schema([("transaction_id", pa.int64()), ("customer_id", pa.int64()), ("amount", pa.float64()),
                       ("currency", pa.string()), ("timestamp", pa.string()), ("category", pa.string()),
                       ("source_file", pa.string()), ("line_no", pa.int64()), ("ingested_at", pa.timestamp("us"))])
ARROW_UPDATES = pa.schema([("change_id", pa.int64()), ("customer_id", pa.int64()), ("op", pa.string()),
                           ("country", pa.string()), ("signup_date", pa.string()), ("email", pa.string()),
                           ("changed_at", pa.timestamp("us")), ("received_at", pa.timestamp("us"))])


def _write_files(folder, groups, schema):
    """One parquet file per group, with increasing modification times (arrival order)."""
    folder.mkdir()
    base = time.time() - 1000
    for i, rows in enumerate(groups):
        path = folder / f"{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), path)
        os.utime(path, (base + i, base + i))


@pytest.fixture()
def landing(spark, tmp_path):
    rows = _landing_rows()
    files = sorted({r[6] for r in rows})
    _write_files(tmp_path / "landing", [[r for r in rows if r[6] == f] for f in files], ARROW_TXN)
    return str(tmp_path / "landing"), spark.createDataFrame(rows, TXN_SCHEMA)


@pytest.fixture()
def customers(spark):
    rows = [(1, "FI", "2020-01-01", "a@example.com", "crm.csv", 2), (2, "SE", None, None, "crm.csv", 3)]
    return clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA), LENIENT)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_change_stream_equals_merge(spark, tmp_path, customers):
    t0 = datetime(2024, 1, 1)
    # Made-up change events, delivered out of order and once twice.
    events = [
        (1, 1, "upsert", "se", "2021-01-01", "New@Example.com", t0 + timedelta(days=2), t0 + timedelta(days=9)),
        (2, 1, "upsert", "NO", None, None, t0 + timedelta(days=1), t0 + timedelta(days=1)),
        (3, 2, "delete", None, None, None, t0 + timedelta(days=3), t0 + timedelta(days=3)),
        (4, 3, "upsert", "DK", "2022-02-02", "c@example.com", t0 + timedelta(days=4), t0 + timedelta(days=4)),
        (5, 3, "upsert", "XX", None, None, t0 + timedelta(days=5), t0 + timedelta(days=5)),
        (2, 1, "upsert", "NO", None, None, t0 + timedelta(days=1), t0 + timedelta(days=10)),
    ]
    df = spark.createDataFrame(events, UPDATES_SCHEMA)
    folder = tmp_path / "updates"
    _write_files(folder, [[ev] for ev in sorted(events, key=lambda e: e[7])], ARROW_UPDATES)
    stream = CustomerChangeStream(str(tmp_path / "store"), customers)
    stream.start(change_stream(spark, str(folder), files_per_trigger=1), str(tmp_path / "ckpt")).awaitTermination()
    want = upsert_merge(customers, applicable_events(df, LENIENT))
    cols = ["customer_id", "country", "signup_date", "email", "last_change_id"]
    got = _rows(stream.table(spark), cols)
    assert got == _rows(want, cols)
    assert [r[0] for r in got] == [1, 3]
    assert got[0][1] == "SE" and got[0][3] == "new@example.com" and got[0][4] == 1
