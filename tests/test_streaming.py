"""The order stream on a few hand-made deliveries: moves, invalidation, restarts.

The order rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from helpers import raw_orders
from martcraft.plans import staging
from martcraft.streaming import orders as order_stream

LOAD_1 = dt.datetime(2025, 1, 2, 3)
LOAD_2 = dt.datetime(2025, 1, 3, 3)
LOAD_3 = dt.datetime(2025, 1, 4, 3)


def _deliver(spark, folder, name, rows, loaded_at):
    raw_orders(spark, rows, loaded_at).coalesce(1).write.parquet(f"{folder}/{name}")
    # The stream takes files by their time, which some file systems keep in whole seconds only.
    for file in (folder / name).glob("*.parquet"):
        os.utime(file, (loaded_at.timestamp(), loaded_at.timestamp()))


def test_best_copy_is_read_back_from_its_priority(spark):
    rows = raw_orders(spark, [
        ("L1", "O1", "C1", "P1", "2", "10.00", "EUR", "completed", "2025-01-01 10:00:00"),
        ("L1", "O1", None, "P1", "3", "10.50", "EUR", "refunded", "2025-01-03 11:12:13"),
        ("L2", "", "C1", "P1", "x", "-1", "XXX", "pending", "no time")], LOAD_1)
    best = order_stream.best_copies(rows)
    newest = staging.newest_copies(staging.clean_order_rows(rows))
    columns = ["order_line_id", *staging.COPY_PAYLOAD]
    assert best.select(columns).schema.simpleString() == newest.select(columns).schema.simpleString()
    assert sorted(best.select(columns).collect(), key=lambda r: r[0]) \
        == sorted(newest.select(columns).collect(), key=lambda r: r[0])
    # The state holds each value once, not once to compare and once to keep.
    assert "AS row" not in best._jdf.queryExecution().optimizedPlan().toString()


def test_state_saves_changes_only(spark):
    order_stream.use_rocksdb_state(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled") == "true"
