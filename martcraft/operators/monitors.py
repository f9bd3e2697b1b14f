"""Health monitors: one-row metrics judged against inclusive bounds.

A metric is a one-row DataFrame ``(metric_value double, detail string)``.  A
``HealthCheck`` pairs a metric with bounds; ``judge`` turns a set of checks
into PASS/FAIL rows with a reason, all in one lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.functions.parsing import wall_clock


@dataclass(frozen=True)
class HealthCheck:
    name: str
    metric: DataFrame
    lower: float | None = None
    upper: float | None = None


def metric_row(df: DataFrame, value, detail) -> DataFrame:
    """A one-row metric from a global aggregation (empty input still gives a row)."""
    return df.agg(value.cast("double").alias("metric_value"),
                  detail.cast("string").alias("detail"))


def _bounds_text(lower: float | None, upper: float | None) -> str:
    if lower is not None and upper is not None:
        return f"between {lower:g} and {upper:g}"
    if upper is not None:
        return f"at most {upper:g}"
    return f"at least {lower:g}"


def judge(checks: Sequence[HealthCheck], checked_at) -> DataFrame:
    """PASS/FAIL per check.  A NULL metric fails; the bounds include their ends."""
    rows = []
    for check in checks:
        v = F.col("metric_value")
        ok = F.lit(True)
        if check.lower is not None:
            ok = ok & (v >= F.lit(float(check.lower)))
        if check.upper is not None:
            ok = ok & (v <= F.lit(float(check.upper)))
        bounds = _bounds_text(check.lower, check.upper)
        status = F.when(v.isNull(), F.lit("FAIL")).when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))
        reason = (F.when(v.isNull(), F.lit("no metric value (empty input)"))
                  .when(ok, F.format_string(f"ok: %s is {bounds}", v.cast("string")))
                  .otherwise(F.format_string(f"out of bounds: %s is not {bounds}", v.cast("string"))))
        details = F.when(F.col("detail").isNull(), reason) \
            .otherwise(F.concat(F.col("detail"), F.lit(" | "), reason))
        rows.append(check.metric.select(
            F.lit(check.name).alias("check_name"),
            wall_clock(checked_at).alias("checked_at"),
            status.alias("status"),
            v.cast("double").alias("metric_value"),
            details.alias("details"),
        ))
    return reduce(DataFrame.unionByName, rows)
