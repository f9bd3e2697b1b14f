"""Type-2 history (slowly changing dimension) operators.

Change is detected by timestamp: a key's open version is closed and a new one
opened only when a folded state carries a strictly later timestamp; an equal
or older timestamp changes nothing, and a key absent from a state keeps its
open version.  Versions carry ``valid_from`` and ``valid_to`` (NULL while open).

Two equivalent ways to build a history are offered:

* ``fold_state`` folds one state into a stored history (incremental runs).
* ``versions_from_states`` folds a whole sequence of states at once: a key's
  version opens at each state whose timestamp beats the running maximum of the
  key's earlier states.  Both windows are per key, and a key has at most one
  row per folded state, so no window partition grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.functions.parsing import wall_clock

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def fold_state(history: DataFrame, state: DataFrame, key: str, ts: str,
               columns: Sequence[str]) -> DataFrame:
    """Fold one state (one row per key) into ``history``.

    ``columns`` are the version columns in output order (they include ``key``
    and ``ts``); the result has ``columns + [valid_from, valid_to]``.
    """
    closed = history.where(F.col(VALID_TO).isNotNull())
    open_versions = history.where(F.col(VALID_TO).isNull())

    h = open_versions.select(*[F.col(c).alias(f"h_{c}") for c in columns],
                             F.col(VALID_FROM).alias("h_valid_from"))
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in columns])
    joined = h.join(s, F.col(f"h_{key}") == F.col(f"s_{key}"), "full_outer")

    has_old = F.col(f"h_{key}").isNotNull()
    has_new = F.col(f"s_{key}").isNotNull()
    newer = has_new & (~has_old | (F.col(f"s_{ts}") > F.col(f"h_{ts}")))

    old_version = F.when(has_old, F.struct(
        *[F.col(f"h_{c}").alias(c) for c in columns],
        F.col("h_valid_from").alias(VALID_FROM),
        F.when(newer, F.col(f"s_{ts}")).alias(VALID_TO),
    ))
    new_version = F.when(newer, F.struct(
        *[F.col(f"s_{c}").alias(c) for c in columns],
        F.col(f"s_{ts}").alias(VALID_FROM),
        F.lit(None).cast(history.schema[VALID_TO].dataType).alias(VALID_TO),
    ))
    versions = F.filter(F.array(old_version, new_version), lambda v: v.isNotNull())
    folded = joined.select(F.explode(versions).alias("v")).select("v.*")
    return closed.select(*columns, VALID_FROM, VALID_TO).unionByName(folded)


def opened_versions(history: DataFrame, state: DataFrame, key: str, ts: str,
                    columns: Sequence[str]) -> DataFrame:
    """The versions that folding ``state`` would open, as ``columns + [valid_from]``.

    Only keys and times of ``history`` are read and shuffled, never its whole rows.
    """
    latest = history.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_known")).agg(
        F.max(VALID_FROM).alias("_latest"))
    joined = state.where(F.col(key).isNotNull()).join(latest, F.col(key) == F.col("_known"), "left")
    return joined.where(F.col("_known").isNull() | (F.col(ts) > F.col("_latest"))) \
        .select(*columns, F.col(ts).alias(VALID_FROM))


def closed_by_next(openings: DataFrame, key: str) -> DataFrame:
    """A history from its opened versions: each is valid until the next one of its key."""
    by_key = Window.partitionBy(key).orderBy(VALID_FROM)
    return openings.withColumn(VALID_TO, F.lead(VALID_FROM).over(by_key))


def empty_history(state: DataFrame, columns: Sequence[str], ts: str) -> DataFrame:
    """A history with the schema ``fold_state`` produces and no rows."""
    ts_type = state.schema[ts].dataType
    return (state.select(*columns)
            .withColumn(VALID_FROM, F.col(ts).cast(ts_type))
            .withColumn(VALID_TO, F.lit(None).cast(ts_type))
            .limit(0))


def versions_from_states(states: DataFrame, key: str, seq: str, ts: str,
                         columns: Sequence[str]) -> DataFrame:
    """History produced by folding every state of ``states`` in ``seq`` order.

    ``states`` holds one row per key and state in which the key is present.
    """
    by_key = Window.partitionBy(key).orderBy(seq)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (states
              .withColumn("_first", F.row_number().over(by_key) == 1)
              .withColumn("_prev_max", F.max(ts).over(earlier)))
    opened = ranked.where(F.col("_first") | (F.col(ts) > F.col("_prev_max")))
    return (opened
            .withColumn(VALID_FROM, F.col(ts))
            .withColumn(VALID_TO, F.lead(ts).over(by_key))
            .select(*columns, VALID_FROM, VALID_TO))


def version_at(facts: DataFrame, history: DataFrame, key: str, ts: str,
               columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Point-in-time lookup: attach the version of ``key`` valid at ``ts``.

    A version is valid at ``t`` when ``valid_from <= t`` and ``valid_to`` is
    NULL or after ``t``.  The interval test is part of the join condition, so
    the sort-merge join evaluates it while merging; a key has at most one
    version per folded state, which bounds the candidates per fact row.
    """
    hk = f"_hist_{key}"
    v = history.select(F.col(key).alias(hk),
                       F.col(VALID_FROM).alias(f"_hist_{VALID_FROM}"),
                       F.col(VALID_TO).alias(f"_hist_{VALID_TO}"),
                       *[F.col(c).alias(prefix + c) for c in columns])
    cond = ((facts[key] == v[hk])
            & (v[f"_hist_{VALID_FROM}"] <= facts[ts])
            & (v[f"_hist_{VALID_TO}"].isNull() | (facts[ts] < v[f"_hist_{VALID_TO}"])))
    return (facts.join(v, cond, "left")
            .withColumnRenamed(f"_hist_{VALID_FROM}", prefix + VALID_FROM)
            .drop(hk, f"_hist_{VALID_TO}"))


def versions_at_instant(history: DataFrame, instant) -> DataFrame:
    """Versions valid at a single instant (a filter, no join)."""
    t = wall_clock(instant).cast(history.schema[VALID_FROM].dataType)
    return history.where((F.col(VALID_FROM) <= t)
                         & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))


def interval_violations(history: DataFrame, key: str) -> DataFrame:
    """Rows ``(key, problem, valid_from)`` breaking the history's invariants.

    ``multiple_open``: every open version of a key with more than one;
    ``reversed``: ``valid_to`` not after ``valid_from``;
    ``overlap``: a version starting before the previous one (by ``valid_from``)
    ends, an open previous version never ending.  The windows run once; each
    version yields one row per problem it has.
    """
    per_key = Window.partitionBy(key)
    ordered = per_key.orderBy(VALID_FROM)
    open_count = F.sum(F.when(F.col(VALID_TO).isNull(), 1).otherwise(0)).over(per_key)
    prev_to = F.lag(VALID_TO).over(ordered)
    has_prev = F.lag(F.lit(1)).over(ordered).isNotNull()
    h = history.select(key, VALID_FROM, VALID_TO, open_count.alias("_open_count"),
                       prev_to.alias("_prev_to"), has_prev.alias("_has_prev"))
    problems = F.array(
        F.when(F.col(VALID_TO).isNull() & (F.col("_open_count") > 1), F.lit("multiple_open")),
        F.when(F.col(VALID_TO).isNotNull() & ~(F.col(VALID_TO) > F.col(VALID_FROM)),
               F.lit("reversed")),
        F.when(F.col("_has_prev") & (F.col("_prev_to").isNull()
                                     | (F.col(VALID_FROM) < F.col("_prev_to"))),
               F.lit("overlap")),
    )
    found = F.filter(problems, lambda p: p.isNotNull())
    return h.select(key, F.explode(found).alias("problem"), VALID_FROM)
