"""The nightly build runs every step and reports each table, test and check."""

from __future__ import annotations

import datetime as dt
import os

from martcraft.plans import nightly


def test_nightly_build_reports_every_step(spark, sf0001, tmp_path):
    root = str(tmp_path / "nightly")
    checked = dt.datetime(2026, 7, 2, 6, 0, 0)
    summary = nightly.run_nightly(spark, sf0001, root, checked_at=checked, raise_on_failure=False).collect()
    steps = {}
    for row in summary:
        steps.setdefault(row.step, []).append(row)
    assert len(steps["build"]) == 3 and all(r.value > 0 for r in steps["build"])
    assert len(steps["data_test"]) == 25
    assert len(steps["health_check"]) == 5
    again = nightly.run_nightly(spark, sf0001, root, checked_at=checked + dt.timedelta(days=1), raise_on_failure=False)
    assert again.where("step = 'health_check'").count() == 5
    assert spark.read.parquet(f"{root}/pipeline_health").count() == 10
    history_versions = [n for n in os.listdir(f"{root}/customer_history")
                        if n.startswith("v=")]
    assert len(history_versions) == 1
