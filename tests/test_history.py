"""Type-2 customer history: fold rules, closed form against an iterative fold, lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import raw_customers
from martcraft import schemas
from martcraft.operators.scd2 import interval_violations
from martcraft.plans import history
from martcraft.sources.raw import read_raw_customers

B1, B2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def _row(key, country, updated, email=None):
    return (key, "F", "L", email or f"{key.lower()}@example.com", country, "2024-06-01",
            updated)


# Made-up accounts: A moves, B re-sends an equal timestamp, C an older one, D is
# absent from the second batch, E is new there and F changes only its timestamp.
BATCH_1 = [_row("A", "UK", "2025-01-01 00:00:00"), _row("B", "CA", "2025-01-01 00:00:00"),
           _row("C", "JP", "2025-01-10 00:00:00"), _row("D", "AU", "2025-01-01 00:00:00"),
           _row("F", "US", "2025-01-01 00:00:00")]
BATCH_2 = [_row("A", "US", "2025-02-01 00:00:00"), _row("B", "DE", "2025-01-01 00:00:00"),
           _row("C", "IN", "2025-01-05 00:00:00"), _row("E", "BR", "2025-02-03 00:00:00"),
           _row("F", "US", "2025-02-01 00:00:00")]


@pytest.fixture(scope="module")
def two_batches(spark):
    rows = [(*r, B1) for r in BATCH_1] + [(*r, B2) for r in BATCH_2]
    return raw_customers(spark, rows)


def _versions(df):
    return sorted((r.customer_id, r.country, r.valid_from, r.valid_to) for r in df.collect())


def test_history_case(two_batches):
    t = dt.datetime
    assert _versions(history.snapshot_history(two_batches)) == [
        ("A", "UK", t(2025, 1, 1), t(2025, 2, 1)), ("A", "US", t(2025, 2, 1), None),
        ("B", "CA", t(2025, 1, 1), None), ("C", "JP", t(2025, 1, 10), None),
        ("D", "AU", t(2025, 1, 1), None), ("E", "BR", t(2025, 2, 3), None),
        ("F", "US", t(2025, 1, 1), t(2025, 2, 1)), ("F", "US", t(2025, 2, 1), None)]


def test_replaying_a_batch_changes_nothing(two_batches):
    once = history.snapshot_history(two_batches)
    again = history.fold_extract(once, two_batches, B2)
    assert _versions(again) == _versions(once)


def test_point_in_time_lookup(two_batches):
    h = history.snapshot_history(two_batches)
    at = {r.customer_id: r.country for r in history.customers_at(h, "2025-01-31 00:00:00").collect()}
    assert at["A"] == "UK"
    assert history.customers_at(h, "2025-02-01 00:00:00").where(
        F.col("customer_id") == "A").first().country == "US"
    assert history.customers_at(h, "2024-12-31 00:00:00").where(
        F.col("customer_id") == "A").count() == 0


def test_closed_form_equals_iterative_fold(spark, odd):
    raw = read_raw_customers(spark, odd)
    dates = sorted(r[0] for r in raw.select("extract_date").distinct().collect())
    folded = None
    for d in dates:
        folded = history.fold_extract(folded, raw, d).checkpoint()
    closed = history.snapshot_history(raw).select(*schemas.HISTORY_COLUMNS)
    folded = folded.select(*schemas.HISTORY_COLUMNS)
    assert closed.count() == folded.count()
    assert closed.exceptAll(folded).count() == 0 and folded.exceptAll(closed).count() == 0
    assert interval_violations(closed, "customer_id").count() == 0


def test_history_reads_the_extracts_once(spark, sf0001):
    files = history.snapshot_history(read_raw_customers(spark, sf0001)).inputFiles()
    assert files and not any("raw_customers" in file for file in files)


def test_interval_check_reports_each_problem(spark):
    t = dt.datetime
    rows = [("X", t(2025, 1, 1), None), ("X", t(2025, 2, 1), None),
            ("Y", t(2025, 3, 1), t(2025, 2, 1)), ("Z", t(2025, 1, 1), t(2025, 3, 1)),
            ("Z", t(2025, 2, 1), None)]
    h = spark.createDataFrame(rows, "customer_id string, valid_from timestamp_ntz, "
                                    "valid_to timestamp_ntz")
    got = sorted((r.customer_id, r.problem) for r in interval_violations(h, "customer_id").collect())
    assert got == [("X", "multiple_open"), ("X", "multiple_open"), ("X", "overlap"),
                   ("Y", "reversed"), ("Z", "overlap")]


def test_stored_history_rerun_keeps_version(spark, sf0001, tmp_path):
    raw = read_raw_customers(spark, sf0001)
    root = str(tmp_path / "history")
    first = history.build_history(spark, raw, root)
    second = history.build_history(spark, raw, root)
    assert history.CustomerHistoryStore(spark, root).table.versions() == [1]
    assert first.exceptAll(second).count() == 0


def test_customer_at_order_time_matches_scan(spark, sf0001):
    from martcraft.plans.retail import RetailPipeline
    pipe = RetailPipeline.from_folder(spark, sf0001)
    h = history.snapshot_history(pipe.raw_customers)
    got = {r.order_line_id: (r.valid_from, r.country_at_order)
           for r in history.customer_at_order(pipe.stg_orders, h).collect()}
    versions = {}
    for r in h.collect():
        versions.setdefault(r.customer_id, []).append(r)
    for line in pipe.stg_orders.where(F.col("customer_id").isNotNull()).collect():
        valid = [v for v in versions.get(line.customer_id, [])
                 if v.valid_from <= line.created_at
                 and (v.valid_to is None or line.created_at < v.valid_to)]
        expected = (valid[0].valid_from, valid[0].country) if valid else (None, None)
        assert got[line.order_line_id] == expected


def test_extract_in_several_files_and_redelivery(spark, tmp_path):
    """Made-up CRM rows: the second file of an extract comes later, and again once more."""
    import datetime as dt

    from helpers import raw_customers
    from martcraft.plans import history

    def rows(ids, month):
        return raw_customers(spark, [(f"C-{i}", "A", "B", f"a{i}@example.com", "US", "2024-06-01", f"2024-{6 + month:02d}-02 00:00:00")
                                     for i in ids], dt.date(2025, month, 1))
    store = history.CustomerHistoryStore(spark, str(tmp_path / "history"))
    received = rows([1], 1)
    store.catch_up(received)
    for more in (rows([2], 1), rows([1, 2], 2), rows([3], 1)):
        received = received.union(more)
        got = store.catch_up(received)
        want = history.snapshot_history(received)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    versions = store.table.versions()
    store.catch_up(received.union(rows([2], 1)))
    assert store.table.versions() == versions


def test_newer_extract_adds_only_the_versions_it_opens(spark, tmp_path):
    """Made-up CRM rows: C-2 loses a shared email to C-1 until C-1 takes another one."""
    import datetime as dt

    from helpers import raw_customers
    from martcraft.plans import history

    def row(i, email, day):
        return (f"C-{i}", "A", "B", email, "US", f"2024-06-0{i}", f"{day} 00:00:00")

    extracts = [[row(1, "x@example.com", "2024-07-01"), row(2, "x@example.com", "2024-07-01"), row(3, None, "2024-07-01")],
                [row(3, None, "2025-01-20"), row(4, "y@example.com", "2025-01-21")],
                [row(1, "z@example.com", "2025-02-20"), row(4, "y@example.com", "2024-01-01")],
                [row(5, "z@example.com", "2025-03-20")]]
    store, received = history.CustomerHistoryStore(spark, str(tmp_path / "history")), raw_customers(spark, [])
    for month, rows in enumerate(extracts, 1):
        arrived = raw_customers(spark, rows, dt.date(2025, month, 1))
        store.take(arrived, received)
        received = received.union(arrived)
        store.take(arrived, received)  # delivered again
        want = history.snapshot_history(received)
        assert sorted(map(str, store.read().collect())) == sorted(map(str, want.select(*store.read().columns).collect()))
    assert [store.table.read(v).count() for v in store.table.versions()] == [2, 2, 2, 0]
    late = raw_customers(spark, [row(6, "y@example.com", "2025-01-05")], dt.date(2025, 2, 1))
    store.take(late, received)
    want = history.snapshot_history(received.union(late))
    assert sorted(map(str, store.read().collect())) == sorted(map(str, want.select(*store.read().columns).collect()))
