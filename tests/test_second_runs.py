"""Jobs that run again: later deliveries, features over written tables, CSV files as input."""

import csv
import gzip

from pyspark.sql import functions as F

from clientele.operators.identity import connected_ids
from clientele.plans import catalog, etl, inputs
from clientele.operators.audits import txn_quarantine
from clientele.operators.cleaning import number_copies
from clientele.operators.features import customer_rfm
from clientele.operators.quality import transaction_profile
from clientele.plans.etl import reload_cleaned, run_etl
from clientele.plans.incremental import incremental_load
from clientele.plans.merge import as_changes, current_customers, merge_changes
from clientele.plans.inputs import load_cleaned
from clientele.settings import LENIENT
from tests.fixtures import  customers_df, txn_df


def test_files_that_arrive_later_in_a_loaded_period_are_not_lost(spark, sf0001, tmp_path):
    c = load_cleaned(spark, sf0001, materialize=True)
    expected = sorted(map(str, c.final.collect()))
    times = sorted(r[0] for r in c.raw_txn.select(F.col("ingested_at").cast("string")).distinct().collect())
    middle = times[len(times) // 2]
    first = c.raw_txn.where(F.col("ingested_at").cast("string") < middle)
    for days in (120, 1000):
        target = str(tmp_path / f"every-{days}")
        part = incremental_load(first, c.customers, target, days)
        assert 0 < part.count() < len(expected)
        for _ in range(2):
            whole = incremental_load(c.raw_txn, c.customers, target, days)
            assert sorted(map(str, whole.select(*c.final.columns).collect())) == expected


def test_incremental_loads_clean_transactions_only_by_batch(spark, sf0001, monkeypatch):
    expected = sorted(map(str, catalog.final_transactions(spark, sf0001).collect()))
    # Without this, no table of all cleaned transactions can be written beforehand.
    monkeypatch.setattr(inputs, "stage", None)
    for query in (catalog.incremental_txn_load, catalog.incremental_load_restart):
        assert sorted(map(str, query(spark, sf0001, batch_days=400).collect())) == expected


def test_cleaned_tables_stay_readable_when_a_later_run_writes_others(spark, tmp_path):
    from clientele.sources.sinks import commit_run, new_run_id, write_table

    run_etl(customers_df(spark), txn_df(spark), str(tmp_path), LENIENT)
    before = [df.count() for df in reload_cleaned(spark, str(tmp_path))]
    run = new_run_id()
    write_table(spark.range(3), str(tmp_path), "features", run)
    commit_run(spark, str(tmp_path), run)
    assert [df.count() for df in reload_cleaned(spark, str(tmp_path))] == before == [5, 7]


def test_a_long_chain_of_shared_addresses_is_one_cluster(spark):
    links = [(i, f"m{i + k}") for i in range(300) for k in (0, 1)]
    rows = connected_ids(spark.createDataFrame(links, "customer_id long, email string")).collect()
    assert {(r.customer_id, r.label) for r in rows} == {(i, 0) for i in range(300)}


def test_texts_survive_the_written_tables(spark, tmp_path):
    # Made-up texts that CSV files could damage.
    texts = ["", None, "a\nb", "a\r\nb", 'say "x", y', "\\", " pad ", "NA"]
    rows = [(i, "SE", "2023-01-01", t) for i, t in enumerate(texts)]
    run_etl(customers_df(spark, rows), txn_df(spark), str(tmp_path), LENIENT)
    kept = {r.customer_id: r.email for r in reload_cleaned(spark, str(tmp_path))[0].collect()}
    assert kept == {i: t if t is None else t.lower() for i, t in enumerate(texts)}


def test_late_and_repeated_changes_leave_newer_rows_alone(spark, tmp_path):
    def changes(*rows):
        return spark.createDataFrame([(c, op, "SE", None, email, at, n) for c, op, email, at, n in rows],
                                     "customer_id long, op string, country string, signup_date date, email string, "
                                     "at string, change_id long").withColumn("changed_at", F.col("at").cast("timestamp_ntz"))

    base = spark.createDataFrame([(1, "SE", None, "a"), (2, "SE", None, "b"), (3, "SE", None, "c")],
                                 "customer_id long, country string, signup_date date, email string")
    new = changes((1, "upsert", "a2", "2024-01-02", 5), (2, "delete", None, "2024-01-02", 6), (4, "upsert", "d", "2024-01-01", 1))
    late = changes((1, "upsert", "a1", "2024-01-01", 9), (2, "upsert", "b1", "2024-01-01", 2))
    merge_changes(as_changes(base), str(tmp_path))
    for delivery in (new, late, new):
        stored = merge_changes(delivery, str(tmp_path))
        assert {(r.customer_id, r.email, r.last_change_id) for r in current_customers(stored).collect()} == {
            (1, "a2", 5), (3, "c", None), (4, "d", 1)}


def test_features_built_again_with_other_settings(spark, sf0001):
    before, after = ({r.customer_id: r.asDict() for r in query(spark, sf0001).collect()}
                     for query in (catalog.feature_job, catalog.feature_rerun_new_settings))
    assert before.keys() == after.keys()
    changed = {c for i, row in after.items() for c in row if row[c] != before[i][c]}
    assert "days_since_last_transaction" in changed
    assert changed <= {"days_since_last_transaction", "is_high_value", "is_churning", "is_churning_2"}


def test_rejected_rows_come_from_the_arranged_transactions(spark, tmp_path):
    copies = spark.createDataFrame([(1, 7, 1, "SE"), (1, 7, 2, "SE"), (2, 8, 1, None)], "transaction_id long, customer_id long, _pos int, _country string")
    copies = copies.selectExpr("*", "'f' AS source_file", "2L AS line_no", "timestamp_ntz'2024-07-01' AS ingested_at")
    rejected = txn_quarantine(txn_df(spark).where("transaction_id = 61"), copies)
    assert {(r.transaction_id, r.reason) for r in rejected.collect()} == {(1, "duplicate"), (2, "orphan"), (61, "missing_amount")}
    assert "Exchange" not in rejected._jdf.queryExecution().executedPlan().toString()


def test_numbered_transactions_are_in_order_of_their_ids(spark):
    rows = spark.range(200).selectExpr("(id * 37) % 100 AS transaction_id", "'f' AS source_file", "id AS line_no", "timestamp_ntz'2024-07-01' AS ingested_at")
    numbered = number_copies(rows)
    assert numbered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert numbered.groupBy("_pos").count().orderBy("_pos").collect() == [(1, 100), (2, 100)]
    ids = [r.transaction_id for r in numbered.sortWithinPartitions("transaction_id").collect()]
    assert ids == sorted(ids)


def test_written_transactions_ascend_over_all_files(spark, tmp_path):
    txn = txn_df(spark, [(i * 37 % 1000, 1, 5.0, "EUR", None, "food") for i in range(1000)]).repartition(4)
    run_etl(customers_df(spark), txn, str(tmp_path), LENIENT)
    ids = []
    for file in sorted((tmp_path / "transactions_cleaned").rglob("part-*")):
        with gzip.open(file, "rt") as f:
            ids += [int(r["transaction_id"]) for r in csv.DictReader(f)]
    assert ids == list(range(1000))


def test_features_do_not_need_transaction_ids(spark):
    # Two purchases of one moment: whichever comes first, the gaps are 0 and 2 days.
    rows = [(1, f"2024-01-0{d} 10:00:00", 5.0, "food", "EUR") for d in (1, 3, 1)]
    txn = spark.createDataFrame(rows, "customer_id long, t string, amount_in_eur double, category string, currency string")
    row = customer_rfm(txn.withColumn("timestamp", F.col("t").cast("timestamp_ntz")), LENIENT).first()
    assert (row.transaction_count, row.mean_interevent_days, row.total_spend) == (3, 1.0, 15.0)


def test_profile_counts_customers_apart_from_other_aggregates(spark):
    txn = spark.createDataFrame([(1, "EUR"), (1, "SEK"), (2, "EUR"), (None, "EUR")], "customer_id long, currency string")
    txn = txn.selectExpr("*", "'food' AS category", "timestamp_ntz'2024-07-01' AS timestamp")
    profile = transaction_profile(txn, txn)
    assert {(r.total_transactions, r.unique_customers, tuple(r.currencies)) for r in profile.collect()} == {(4, 2, ("EUR", "SEK"))}
    plan = profile._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "keys=[customer_id" in line and "collect_set" in line]


def test_written_tables_are_compressed(spark, tmp_path):
    run_etl(customers_df(spark), txn_df(spark), str(tmp_path), LENIENT)
    files = list((tmp_path / "transactions_cleaned").rglob("part-*"))
    assert files and all(f.name.endswith(".csv.gz") for f in files)


def test_many_customers_are_hashed_and_transactions_not_sorted_by_customer(spark, tmp_path, monkeypatch):
    plain = run_etl(customers_df(spark), txn_df(spark), str(tmp_path / "a"), LENIENT).transactions.collect()
    monkeypatch.setattr(etl, "MANY_CUSTOMERS", 1)
    hashed = run_etl(customers_df(spark), txn_df(spark), str(tmp_path / "b"), LENIENT).transactions
    assert "ShuffledHashJoin" in hashed._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, hashed.collect())) == sorted(map(str, plain)) and plain


def test_transactions_move_once_however_many_customers_there_are(spark, tmp_path, monkeypatch):
    # Copies of one id that differ in customer and currency; customers 8 and 9 are unknown.
    rows = [(i % 40, i % 10, 5.0, (None, "SEK", "usd")[i % 3], None, "food") for i in range(120)]
    rows += [(i % 40, 9 - i % 10, 7.0, "NA", None, "toys") for i in range(80)]
    customers = customers_df(spark, [(i, ("SE", "DK", "NO", "FI")[i % 4], None, None) for i in range(8)])

    def outputs(folder):
        result = run_etl(customers, txn_df(spark, rows), str(tmp_path / folder), LENIENT)
        rejected = spark.read.parquet(str(tmp_path / folder / "transactions_rejected"))
        return result.transactions, [sorted(map(str, df.collect())) for df in (result.transactions, rejected.drop("run"))]

    few = outputs("few")
    monkeypatch.setattr(etl, "MANY_CUSTOMERS", 1)
    many = outputs("many")
    assert many[1] == few[1] and few[1][0] and any("orphan" in r for r in few[1][1])
    # What is sent to the customers holds no amounts.
    plan = many[0]._jdf.queryExecution().executedPlan().toString().splitlines()
    sent = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(customer_id" in line and "Project [transaction_id" in below]
    assert sent and not [line for line in sent if "amount" in line]
