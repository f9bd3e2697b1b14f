"""The watch over made-up feeds: gaps, silence, restarts and any batching."""

from __future__ import annotations

import datetime as dt
import random

from helpers import raw_customers, raw_orders
from martcraft import schemas
from martcraft.streaming import deliveries

DAY = dt.date


def _delivered(spark, days):
    return spark.createDataFrame([(feed, day) for feed, held in days.items() for day in held], deliveries.DELIVERIES)


def _plain(days):
    """The same by walking over every calendar day."""
    latest, out = max(day for held in days.values() for day in held), set()
    for feed, held in days.items():
        day, run = min(held), None
        while day <= latest:
            if day in held:
                if run:
                    out.add((feed, run[0], run[1], day))
                run = None
            elif day < latest and (feed == "raw_orders" or day.day == 1):
                run = (run[0], run[1] + 1) if run else (day, 1)
            day += dt.timedelta(1)
        if run:
            out.add((feed, run[0], run[1], None))
    return out


def test_gaps_equal_a_walk_over_the_calendar(spark):
    rng = random.Random(5)
    for _ in range(6):
        days = {feed: {DAY(2025, 1, 1) + dt.timedelta(rng.randint(0, 200)) for _ in range(size)}
                for feed, size in (("raw_orders", 120), ("raw_customers", 4), ("raw_catalog_extracts", 2))}
        days["raw_customers"] |= {DAY(2025, 1, 1), DAY(2025, 2, 1), DAY(2025, 4, 1)}
        rows = _delivered(spark, days)
        assert set(map(tuple, deliveries.missed_deliveries(rows.union(rows)).collect())) == _plain(days)


def test_silence_of_all_feeds_shows_against_the_calendar(spark):
    rows = _delivered(spark, {"raw_orders": {DAY(2025, 1, 1)}})
    assert deliveries.missed_deliveries(rows).count() == 0
    assert [tuple(r) for r in deliveries.missed_deliveries(rows, today=DAY(2025, 1, 4)).collect()] == \
        [("raw_orders", DAY(2025, 1, 2), 2, None)]


def test_an_alert_is_raised_once_and_before_the_feed_returns(spark, tmp_path):
    landing, watch = str(tmp_path / "landing"), deliveries.DeliveryWatch(spark, str(tmp_path / "watch"))

    def deliver(name, orders=(), customers=()):
        line = ("L", "O", "C", "P", "1", "1.00", "USD", "completed", "2025-01-01")
        account = ("C", "A", "B", None, "DE", "2025-01-01", "2025-01-01 00:00:00")
        raw_orders(spark, [(*line, dt.datetime(2025, 1, day, 3)) for day in orders]).write.parquet(f"{landing}/raw_orders/{name}")
        raw_customers(spark, [(*account, day) for day in customers]).write.parquet(f"{landing}/raw_customers/{name}")
        spark.createDataFrame([], schemas.RAW_CATALOG_EXTRACTS).write.parquet(f"{landing}/raw_catalog_extracts/{name}")
        deliveries.run_delivery_watch(deliveries.read_delivery_stream(spark, landing), str(tmp_path / "watch"),
                                      str(tmp_path / "checkpoint"))
        return sorted(map(tuple, watch.raised.read().collect()))

    silent = ("raw_orders", DAY(2025, 1, 3))
    assert deliver("a", orders=[1, 2, 2], customers=[DAY(2025, 1, 1)]) == []
    assert deliver("b", customers=[DAY(2025, 1, 6)]) == [silent]
    assert [tuple(r) for r in watch.alerts().collect()] == [(*silent, 3, None)]
    assert deliver("c", orders=[8, 9]) == [silent]
    assert [tuple(r) for r in watch.alerts().collect()] == [(*silent, 5, DAY(2025, 1, 8))]

    # A batch replayed after a stop leaves everything as it was.
    again = _delivered(spark, {"raw_orders": {DAY(2025, 1, 8), DAY(2025, 1, 9)}})
    last = max(int(n.name.split("=")[1]) for n in (tmp_path / "watch" / "alerts").iterdir() if n.name.startswith("batch_id="))
    watch.take(again, last)
    assert watch.raised.read().count() == 1 and watch.alerts().count() == 1
