"""Small raw tables built by the tests.

All rows below are made up for the tests (names and addresses are invented).
File order is given by (source_file, line_no) and, for transactions, the
arrival time of the landing file.
"""

from __future__ import annotations

from datetime import datetime

CUSTOMER_SCHEMA = ("customer_id bigint, country string, signup_date string, email string, "
                   "source_file string, line_no bigint")
TXN_SCHEMA = ("transaction_id bigint, customer_id bigint, amount double, currency string, timestamp string, "
              "category string, source_file string, line_no bigint, ingested_at timestamp_ntz")

GOLDEN_CUSTOMERS = [
    (2, "se", "2023-02-01", "Bo@Example.com"),
    (1, "DK", "2023-01-15", "ANA@example.com"),
    (1, "NO", "2023-06-01", "late@example.com"),
    (3, "DE", "2023-03-01", "first@example.com"),
    (3, "fi", "2023-03-02", None),
    (4, "NO", "2023-04-01", "bo@example.com"),
    (5, "SE", None, None),
    (6, " SE", "2023-05-01", "space@example.com"),
    (None, "DK", "2023-05-02", "noid@example.com"),
    (7, None, "2023-05-03", "nocountry@example.com"),
]

GOLDEN_TXNS = [
    (10, 1, 100.00, "dkk", "2024-01-01 23:00:00", "Food"),
    (11, 1, 200.00, None, "2024-01-02 01:00:00", "FOOD"),
    (12, 1, 50.00, "EUR", "2024-01-04 01:00:00", None),
    (12, 1, 999.00, "EUR", "2024-01-05 01:00:00", "toys"),
    (20, 2, -5.00, "SEK", "2024-01-09 10:00:00", "books"),
    (20, 2, 1000.00, "sek", "2024-01-10 10:00:00", "Books"),
    (21, 2, 30.00, "USD", "2024-02-10 09:00:00", "toys"),
    (30, 3, 80.00, "na", "2024-03-31 02:30:00", "NA"),
    (40, 4, 25.00, "usd", "2024-02-11 12:00:00", ""),
    (50, 6, 10.00, None, "2024-06-01 00:00:00", "food"),
    (60, 1, 0.0, "EUR", "2024-01-06 00:00:00", "food"),
    (61, 1, None, "EUR", "2024-01-06 00:00:00", "food"),
    (None, 1, 10.00, "EUR", "2024-01-06 00:00:00", "food"),
    (62, None, 10.00, "EUR", "2024-01-06 00:00:00", "food"),
]

ARRIVAL = datetime(2024, 7, 1, 12, 0, 0)


def customers_df(spark, rows=GOLDEN_CUSTOMERS, source="crm/export.csv"):
    return spark.createDataFrame([(*r, source, i + 2) for i, r in enumerate(rows)], CUSTOMER_SCHEMA)


def txn_df(spark, rows=GOLDEN_TXNS, source="pos/lane1.csv", arrival=ARRIVAL):
    return spark.createDataFrame([(*r, source, i + 2, arrival) for i, r in enumerate(rows)], TXN_SCHEMA)
