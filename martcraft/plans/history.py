"""Type-2 customer history built from the monthly CRM extracts.

The history folds, in extract order, the cleaned CRM state at every extract
date (``stage_customers`` over the rows delivered by then).  Instead of
re-running staging once per extract, ``snapshot_history`` derives every
state's rows directly:

* an account's row in the state at ``d`` is its best row from the latest
  extract on or before ``d`` that holds it, so it changes only at extracts
  that carry the account;
* the email merge can only drop an account whose email some other account
  also uses at some time ("contested" emails, a small share).  Only those
  accounts are expanded to every extract date to replay the merge there.

The states then fold by ``versions_from_states``: per account, a version opens
whenever ``updated_at`` beats every earlier folded ``updated_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.operators.dedupe import asc_nulls_last, keep_first, rank_within_key
from martcraft.operators.scd2 import (VALID_FROM, VALID_TO, closed_by_next, empty_history, fold_state,
                                      interval_violations, opened_versions, version_at,
                                      versions_at_instant, versions_from_states)
from martcraft.plans import staging
from martcraft.plans.marts import attributable_lines
from martcraft.plans.retail import RetailPipeline, workspace
from martcraft.functions.money import cents_to_usd
from martcraft.functions.text import clean_email
from martcraft.operators.calendar import month_start
from martcraft.session import stored
from martcraft.sources.tables import VersionedTable, read_text_file, write_text_file

KEY = "customer_id"
TS = "updated_at"
COLUMNS = schemas.STG_CUSTOMERS_COLUMNS
DEFAULT_INSTANT = "2025-12-31 23:59:59"
ADDED_TO = "added-to="


def crm_states(raw_customers: DataFrame) -> DataFrame:
    """Rows ``(COLUMNS, seq)``: each account in each CRM state where it matters.

    ``seq`` is the extract date of the state.  Accounts with an uncontested (or
    no) email appear at the extracts that carry them; accounts touched by a
    contested email appear at every extract date from their first one, minus
    the dates at which the merge drops them.
    """
    rows = stored(extract_rows(raw_customers))  # read several times below
    holders = (rows.where(F.col("email").isNotNull())
               .groupBy("email").agg(F.countDistinct(KEY).alias("_holders")))
    contested_emails = holders.where(F.col("_holders") > 1).select("email")
    contested_keys = (rows.join(contested_emails, "email", "left_semi")
                      .select(KEY).distinct())

    plain = rows.join(contested_keys, KEY, "left_anti").withColumnRenamed("extract_date", "seq")

    contested_rows = rows.join(contested_keys, KEY, "left_semi")
    # One row per extract date: bounded by the number of deliveries, so broadcast.
    dates = rows.select(F.col("extract_date").alias("seq")).distinct()
    expanded = contested_rows.join(F.broadcast(dates), F.col("extract_date") <= F.col("seq"))
    current = keep_first(expanded, [KEY, "seq"], [F.col("extract_date").desc()])
    ranked = rank_within_key(current.where(F.col("email").isNotNull()), ["seq", "email"],
                             staging.survivor_order(), rank_col="_email_rank")
    survivors = (ranked.where(F.col("_email_rank") == 1).drop("_email_rank")
                 .unionByName(current.where(F.col("email").isNull())))
    return plain.select(*COLUMNS, "seq").unionByName(survivors.select(*COLUMNS, "seq"))


def extract_rows(raw_customers: DataFrame) -> DataFrame:
    """Per account and extract: its best row there, cleaned, with ``extract_date``."""
    parsed = raw_customers.withColumn("_updated_ts", staging.parse_iso_datetime("updated_at"))
    order = [F.col("_updated_ts").desc_nulls_last(), *asc_nulls_last(staging.CUSTOMER_RAW_ORDER)]
    best = keep_first(parsed, [KEY, "extract_date"], order)
    return staging.clean_customer_rows(best, extra=("extract_date",))


def snapshot_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 history after folding the CRM state of every extract, in order."""
    return versions_from_states(crm_states(raw_customers), KEY, "seq", TS, COLUMNS)


def fold_extract(history: DataFrame | None, raw_customers: DataFrame, extract_date) -> DataFrame:
    """Fold the CRM state at ``extract_date`` into ``history`` (or into an empty one)."""
    state = staging.stage_customers_as_of(raw_customers, extract_date)
    if history is None:
        history = empty_history(state, COLUMNS, TS)
    return fold_state(history.select(*schemas.HISTORY_COLUMNS), state, KEY, TS, COLUMNS)


def state_changes(earlier: DataFrame, extract: DataFrame, extract_date) -> DataFrame:
    """The CRM state at ``extract_date``, the newest, without accounts that cannot have changed.

    It holds the accounts of the new ``extract`` and all that ever shared an email with another,
    since the merge may now keep one it dropped before.  Shared emails are found by hashes; equal
    hashes of different emails only add accounts that have not changed.
    """
    received = earlier.unionByName(extract).withColumn("_account", F.xxhash64(KEY))
    held = received.where(clean_email("email").isNotNull()).select(
        "_account", F.xxhash64(clean_email("email")).alias("_email"))
    shared = stored(held.groupBy("_email").agg(F.min("_account").alias("_least"), F.max("_account").alias("_most"))
                    .where(F.col("_least") != F.col("_most")).select("_email"))
    # Stored, so that their known size decides how they are joined.
    sharing = stored(held.join(shared, "_email", "left_semi").select("_account").distinct())
    alone = extract.withColumn("_account", F.xxhash64(KEY)).join(sharing, "_account", "left_anti")
    rows = received.join(sharing, "_account", "left_semi").unionByName(alone).drop("_account")
    return staging.stage_customers_as_of(rows, extract_date)


def changed_accounts(history: DataFrame, raw_customers: DataFrame, extract_date) -> int:
    """Accounts the fold of ``extract_date`` would open or close a version for."""
    state = staging.stage_customers_as_of(raw_customers, extract_date).select(KEY, TS)
    open_versions = history.where(F.col(VALID_TO).isNull()).select(
        F.col(KEY).alias("_k"), F.col(TS).alias("_open_ts"))
    joined = state.join(open_versions, F.col(KEY) == F.col("_k"), "left")
    return joined.where(F.col("_k").isNull() | (F.col(TS) > F.col("_open_ts"))).count()


class CustomerHistoryStore:
    """The stored customer history: immutable versions plus the list of folded extracts.

    A stored version is either the whole history or only what an extract added to the one
    before; its list of extracts then names that one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)
        self.spark = spark

    def read(self) -> DataFrame | None:
        parts = self._parts()
        if len(parts) < 2:
            return parts[0] if parts else None
        return closed_by_next(self._openings(parts), KEY).select(*schemas.HISTORY_COLUMNS)

    def _parts(self) -> list[DataFrame]:
        """The newest whole history after what was added to it since."""
        parts, version = [], self.table.latest()
        while version is not None:
            parts.append(self.table.read(version))
            added_to = [line for line in self._listed(version) if line.startswith(ADDED_TO)]
            version = int(added_to[0].removeprefix(ADDED_TO)) if added_to else None
        return parts

    def _openings(self, parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [part.select(*COLUMNS, VALID_FROM) for part in parts])

    def _listed(self, version: int) -> list[str]:
        return (read_text_file(self.spark, self._folded_path(version)) or "").split()

    def folded_extracts(self) -> list[str]:
        version = self.table.latest()
        if version is None:
            return []
        return sorted(line for line in self._listed(version) if not line.startswith(ADDED_TO))

    def _folded_path(self, version: int) -> str:
        return f"{self.table.root}/_folded-{version:08d}"

    def publish(self, history: DataFrame, folded: list[str]) -> DataFrame:
        """Store a version; its list of extracts is there before the version is current."""
        write_text_file(self.spark, self._folded_path(self.table.next_version()), "\n".join(sorted(folded)))
        return self.table.publish(history.select(*schemas.HISTORY_COLUMNS))

    def take(self, arrived: DataFrame, earlier: DataFrame) -> None:
        """Fold rows that just arrived, given all rows received before them.

        An extract newer than all folded ones stores only the versions it opens.  Anything
        else that is new goes through :meth:`catch_up`.
        """
        folded = self.folded_extracts()
        fresh = [f for f in extract_fingerprint(arrived.distinct()) if f not in folded]
        if not fresh:
            return
        if not folded or fresh[0][:10] <= folded[-1][:10]:
            self.catch_up(earlier.unionByName(arrived))
            return
        for fingerprint in fresh:
            extract_date = fingerprint[:10]
            extract = arrived.where(F.col("extract_date") == F.lit(extract_date).cast("date"))
            opened = opened_versions(self._openings(self._parts()), state_changes(earlier, extract, extract_date),
                                     KEY, TS, COLUMNS)
            folded = folded + [fingerprint]
            listed = [*sorted(folded), f"{ADDED_TO}{self.table.latest()}"]
            write_text_file(self.spark, self._folded_path(self.table.next_version()), "\n".join(listed))
            self.table.publish(opened)
            earlier = earlier.unionByName(extract)

    def catch_up(self, received: DataFrame) -> DataFrame:
        """Bring the history in line with all CRM rows received so far.

        Extracts newer than all folded ones are folded in order.  Where rows were added to an
        extract folded before, or an older one arrives late, the history is built anew.  Rows
        delivered again change nothing.
        """
        received = received.distinct()
        delivered, folded, history = extract_fingerprint(received), self.folded_extracts(), self.read()
        if history is not None and delivered == folded:
            return history
        fresh = sorted(set(delivered) - set(folded))
        if set(folded) - set(delivered) or (folded and fresh[0][:10] <= folded[-1][:10]):
            return self.publish(snapshot_history(received), delivered)
        for extract_date in (f[:10] for f in fresh):
            known = received.where(F.col("extract_date") <= F.lit(extract_date).cast("date"))
            history = fold_extract(history, known, extract_date)
        return self.publish(history, delivered)

    def merge_extract(self, raw_customers: DataFrame, extract_date) -> DataFrame:
        """Upsert the CRM state at ``extract_date``; a no-op when it changes nothing.

        The merged history is written as a new version and becomes current only
        once complete, so a stop part-way leaves the previous version in place
        and a rerun folds the same state again with the same result.
        """
        key = str(extract_date)
        current = self.read()
        folded = self.folded_extracts()
        if current is not None and key in folded:
            return current
        if current is not None and changed_accounts(current, raw_customers, extract_date) == 0:
            return current
        merged = fold_extract(current, raw_customers, extract_date)
        return self.publish(merged, folded + [key])


def extract_fingerprint(raw_customers: DataFrame) -> list[str]:
    """Delivered extracts with their row count and an order-free content hash
    (one small row per extract), so a changed or re-delivered extract is seen."""
    content = F.xxhash64(*[F.col(c) for c in raw_customers.columns])
    rows = raw_customers.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(content.cast("decimal(38,0)")).cast("string").alias("h")).collect()
    return sorted(f"{r['extract_date']}:{r['n']}:{r['h']}" for r in rows)


def build_history(spark: SparkSession, raw_customers: DataFrame, root: str) -> DataFrame:
    """Build the history from every delivered extract and store it as a new version;
    unchanged extracts leave the stored version as it is."""
    store = CustomerHistoryStore(spark, root)
    fingerprint = extract_fingerprint(raw_customers)
    current = store.read()
    if current is not None and store.folded_extracts() == fingerprint:
        return current
    return store.publish(snapshot_history(raw_customers), fingerprint)


# --------------------------------------------------------------------------- lookups

def customers_at(history: DataFrame, instant=DEFAULT_INSTANT) -> DataFrame:
    return versions_at_instant(history, instant).select(*COLUMNS, VALID_FROM)


def customer_at_order(stg_orders: DataFrame, history: DataFrame) -> DataFrame:
    lines = stg_orders.where(F.col(KEY).isNotNull()).select("order_line_id", KEY, "created_at")
    return version_at(lines, history, KEY, "created_at", ["country"]).select(
        "order_line_id", KEY, "created_at", VALID_FROM, F.col("country").alias("country_at_order"))


def country_changes(history: DataFrame) -> DataFrame:
    # Per customer at most one version per folded extract: a bounded partition.
    ordered = Window.partitionBy(KEY).orderBy(VALID_FROM)
    prev = history.withColumn("from_country", F.lag("country").over(ordered)) \
        .withColumn("_has_prev", F.lag(F.lit(1)).over(ordered).isNotNull())
    return prev.where(F.col("_has_prev") & ~F.col("from_country").eqNullSafe(F.col("country"))) \
        .select(KEY, "from_country", F.col("country").alias("to_country"),
                F.col(VALID_FROM).alias("changed_at"))


def current_drift(history: DataFrame, stg_customers: DataFrame) -> DataFrame:
    compared = ("first_name", "last_name", "email", "country", "updated_at")
    h = history.where(F.col(VALID_TO).isNull()).select(
        F.col(KEY).alias("_hk"), *[F.col(c).alias(f"h_{c}") for c in compared])
    c = stg_customers.select(F.col(KEY).alias("_ck"), *[F.col(x).alias(f"c_{x}") for x in compared])
    joined = h.join(c, F.col("_hk") == F.col("_ck"), "full_outer")
    differs = F.lit(False)
    for x in compared:
        differs = differs | ~F.col(f"h_{x}").eqNullSafe(F.col(f"c_{x}"))
    side = (F.when(F.col("_ck").isNull(), F.lit("history_only"))
            .when(F.col("_hk").isNull(), F.lit("current_only")).otherwise(F.lit("both")))
    return joined.where(F.col("_hk").isNull() | F.col("_ck").isNull() | differs).select(
        F.coalesce("_hk", "_ck").alias(KEY), side.alias("side"),
        F.col("h_country").alias("history_country"), F.col("c_country").alias("current_country"),
        F.col("h_updated_at").alias("history_updated_at"),
        F.col("c_updated_at").alias("current_updated_at"))


def revenue_by_country_at_order(order_lines: DataFrame, history: DataFrame) -> DataFrame:
    lines = attributable_lines(order_lines)
    located = version_at(lines, history, KEY, "created_at", ["country"], prefix="hist_")
    tagged = located.withColumn("country", F.coalesce(F.col("hist_country"), F.lit("Unknown")))
    out = tagged.groupBy(month_start("order_date").alias("month"), "country").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.sum("line_revenue_cents").alias("revenue_cents"))
    return out.select("month", "country", "lines", "orders",
                      cents_to_usd("revenue_cents").alias("revenue_usd"))


# --------------------------------------------------------------------------- jobs

def _stored_history(spark: SparkSession, folder: str) -> DataFrame:
    pipe = RetailPipeline.from_folder(spark, folder)
    return build_history(spark, pipe.raw_customers, workspace(spark, folder, "customer_history"))


def customer_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build (or reuse, when no extract changed) the stored type-2 customer history."""
    return _stored_history(spark, folder)


def customers_as_of_instant(spark: SparkSession, folder: str, instant=DEFAULT_INSTANT) -> DataFrame:
    """Customer attributes as recorded at ``instant``."""
    return customers_at(_stored_history(spark, folder), instant)


def customer_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """The customer version, and so the country, valid when each order line was placed."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return customer_at_order(pipe.stg_orders, _stored_history(spark, folder))


def customer_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded customer move between consecutive versions."""
    return country_changes(_stored_history(spark, folder))


def check_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Open-version and interval violations of the stored history."""
    return interval_violations(_stored_history(spark, folder), KEY)


def history_current_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose open version disagrees with their current staged row."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return current_drift(_stored_history(spark, folder), pipe.stg_customers)


def revenue_by_country_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed revenue by the customer's country when each order was placed."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return revenue_by_country_at_order(pipe.customer_lines, _stored_history(spark, folder))
