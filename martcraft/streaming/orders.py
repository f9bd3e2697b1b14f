"""Continuous staging of order lines and of the daily revenue mart.

The stream keeps, per ``order_line_id``, the best copy seen so far (latest
event time, then the smallest row) as a streaming aggregation: ``min`` over
the copy-priority struct, next to the set of days any copy of the line was
dated.  Spark holds that state in its fault-tolerant state store, so copies
may arrive in any order and batching: an older or equal copy that arrives late
never wins, and a newer one replaces the line even when it makes it invalid.
There is no watermark, because rows for any past day must still be accepted;
the state therefore holds one small row per line.

Each micro-batch emits the lines whose best copy changed.  ``foreachBatch``
writes them to a change log partitioned by batch id and order day, together
with a tombstone on every other day a copy of the line was dated (the days it
may have been counted on before).  A replayed batch rewrites its own folder.
The latest row of a line within one day's partitions therefore tells whether
the line currently counts on that day, so restating the mart reads only the
days the batch touched.  Every few batches the log is compacted into a base
snapshot, so reads never grow with the history of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.operators.dedupe import keep_first
from martcraft.plans import enrich, marts, staging
from martcraft.plans.arrivals import DailyMartStore
from martcraft.sources.tables import folder_bytes, list_names, path_exists

EPOCH_COL = "batch_id"


TOMBSTONE = "tombstone"
DAY = "order_date"


class StagedLineLog:
    """Day-partitioned change log of best copies per order line.

    ``changes/batch_id=N/order_date=D`` holds batch N's new best copies dated D
    and its tombstones for D.  Every ``compact_every`` batches, once enough has
    changed, the current lines are written as ``base/upto=N/order_date=D``; a base counts once its
    ``_SUCCESS`` marker exists.  Readers take the newest complete base plus the
    batches after it.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 10,
                 files_per_day: int = 4):
        self.spark = spark
        self.files_per_day = files_per_day
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/changes/{EPOCH_COL}={batch_id:012d}"

    def _base_path(self, batch_id: int) -> str:
        return f"{self.path}/base/upto={batch_id:012d}"

    def _complete(self, folder: str, prefix: str) -> list[int]:
        out = []
        for name in list_names(self.spark, f"{self.path}/{folder}"):
            if name.startswith(prefix) and path_exists(
                    self.spark, f"{self.path}/{folder}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def write_batch(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write (or, on replay, rewrite) one batch: new best copies on their day and
        tombstones on the line's other copy days.  Returns the rows as stored."""
        day = F.col("created_at").cast("date")
        left = F.array_except("copy_days", F.array(day))
        places = F.concat(
            F.array(F.struct(day.alias(DAY), F.lit(False).alias(TOMBSTONE))),
            F.transform(left, lambda d: F.struct(d.alias(DAY), F.lit(True).alias(TOMBSTONE))))
        columns = [c for c in changes.columns if c not in ("order_line_id", "copy_days")]
        # One explode, not a union: the batch's stateful aggregation runs once.
        rows = changes.withColumn("place", F.explode(places)).select(
            "order_line_id", *[F.when(~F.col("place")[TOMBSTONE], F.col(c)).alias(c) for c in columns],
            "place.*")
        target = self._batch_path(batch_id)
        # A few tasks share each day, instead of every task writing a small file into
        # every day folder.
        share = F.pmod(F.xxhash64("order_line_id"), F.lit(self.files_per_day))
        rows.repartition(DAY, share).write.mode("overwrite").partitionBy(DAY).parquet(target)
        stored = self.spark.read.parquet(target)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0 and self._grown():
            self.compact(batch_id)
        return stored

    def _newest(self) -> tuple[int | None, list[int]]:
        """The newest complete base, and the batches after it."""
        base = max(self._complete("base", "upto="), default=None)
        return base, [e for e in self._complete("changes", f"{EPOCH_COL}=") if base is None or e > base]

    def _grown(self) -> bool:
        """Whether the changes since the last base reach a quarter of its size, so that all
        rewriting together stays in proportion to what arrived."""
        base, batches = self._newest()
        return base is None or 4 * sum(folder_bytes(self.spark, self._batch_path(e)) for e in batches) \
            >= folder_bytes(self.spark, self._base_path(base))

    def _rows(self, days=None) -> DataFrame | None:
        """Rows of the newest base and of the batches after it (each carrying its
        ``batch_id``), restricted to ``days`` by partition pruning when given."""
        base, batches = self._newest()
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(self._base_path(base)))
        if batches:
            parts.append(self.spark.read.option("basePath", f"{self.path}/changes")
                         .parquet(*[self._batch_path(e) for e in batches]))
        if not parts:
            return None
        out = None
        for part in parts:
            part = part.withColumn(DAY, F.col(DAY).cast("date")) \
                .withColumn(EPOCH_COL, F.col(EPOCH_COL).cast("long"))
            if days is not None:
                part = part.where(F.col(DAY).isin(list(days)))
            out = part if out is None else out.unionByName(part, allowMissingColumns=True)
        return out

    def current(self) -> DataFrame | None:
        """The latest best copy of every line (valid or not)."""
        rows = self._rows()
        if rows is None:
            return None
        live = rows.where(~F.col(TOMBSTONE))
        return keep_first(live, ["order_line_id"], [F.col(EPOCH_COL).desc()])

    def current_on(self, days) -> DataFrame | None:
        """Lines whose latest change places them on one of ``days``: per day, the
        newest row of each line, kept when it is not a tombstone."""
        rows = self._rows(days)
        if rows is None:
            return None
        newest = keep_first(rows, ["order_line_id", DAY], [F.col(EPOCH_COL).desc()])
        return newest.where(~F.col(TOMBSTONE))

    def compact(self, upto_batch: int) -> None:
        """Write the current lines, on their day, as a new base."""
        latest = self.current()
        if latest is not None:
            # Rebalancing splits large days over several tasks and joins small ones.
            (latest.hint("rebalance", F.col(DAY)).write.mode("overwrite").partitionBy(DAY)
             .parquet(self._base_path(upto_batch)))

    def staged_lines(self) -> DataFrame:
        """The current staged order lines (valid best copies)."""
        latest = self.current()
        if latest is None:
            return self.spark.createDataFrame([], _staged_schema(self.spark))
        return staging.with_published_prices(latest.where(staging.is_valid_line())) \
            .select(*schemas.STG_ORDERS_COLUMNS)


def _staged_schema(spark: SparkSession):
    empty = spark.createDataFrame([], schemas.RAW_ORDERS)
    return staging.stage_orders(empty).select(*schemas.STG_ORDERS_COLUMNS).schema


def best_copies(raw_stream: DataFrame) -> DataFrame:
    """Streaming best copy per order line and the days its copies were dated
    (state: one row per line, which holds each value of the copy once)."""
    cleaned = staging.clean_order_rows(raw_stream)
    return (cleaned.groupBy("order_line_id")
            .agg(F.min(staging.copy_priority(payload=())).alias("best"),
                 F.collect_set(F.col("created_at").cast("date")).alias("copy_days"))
            .select("order_line_id", *staging.copy_columns("best"), "copy_days"))


def apply_batch(batch: DataFrame, batch_id: int, log: StagedLineLog,
                mart: DailyMartStore | None) -> None:
    """Record changed lines and restate the mart days they may have left or entered."""
    stored = log.write_batch(batch, batch_id)
    if mart is None:
        return
    # The days of one batch's changes and tombstones: at most one row per day.
    touched = [r[DAY] for r in stored.select(DAY).where(F.col(DAY).isNotNull())
               .distinct().collect()]
    if not touched:
        return
    lines = log.current_on(touched)
    valid = lines.where(staging.is_valid_line())
    revenue = enrich.revenue_lines(staging.with_published_prices(valid.drop(DAY)))
    rollup = marts.daily_revenue_cents(revenue).persist()
    present = {r["date_day"] for r in rollup.select("date_day").collect()}
    if present:
        mart.write_days(rollup)
    mart.empty_days([d for d in touched if d not in present])
    rollup.unpersist()


def run_order_stream(raw_stream: DataFrame, log_path: str, checkpoint: str,
                     mart_path: str | None = None, available_now: bool = True,
                     max_batches: int | None = None, compact_every: int = 10):
    """Start (or resume from ``checkpoint``) the staging stream.

    With ``available_now`` it processes everything available and stops;
    ``max_batches`` stops it after that many micro-batches (to exercise
    restarts).  Returns the streaming query handle after it has stopped.
    """
    spark = raw_stream.sparkSession
    use_rocksdb_state(spark)
    log = StagedLineLog(spark, log_path, compact_every)
    mart = DailyMartStore(spark, mart_path) if mart_path else None
    seen = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, log, mart)
        seen.append(batch_id)

    writer = (best_copies(raw_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(seen) < max_batches:
            query.awaitTermination(0.2)
        query.stop()
    return query


STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk and
    checkpointed incrementally) unless the session already chose a provider:
    the best-copy state holds one row per order line and grows with the data.

    A batch then saves only what it changed, not the whole state, and writes rows without
    looking each up again to count them."""
    for key, value in STATE_CONF.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


def read_raw_order_stream(spark: SparkSession, landing: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw order rows from Parquet files dropped into ``landing``."""
    reader = spark.readStream.schema(schemas.RAW_ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
