"""Continuous folding of CRM extracts into the customer history.

Extract files arrive one delivery at a time.  Each micro-batch first stores
its raw rows (one folder per batch id, overwritten if the batch is replayed),
then folds them into the stored history, which keeps per extract only the
versions it opened.  The history store remembers the content of the extracts it has folded, so a repeated
delivery folds nothing twice, an extract may come in several files, and a new
history version is published only once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martcraft import schemas
from martcraft.plans.history import CustomerHistoryStore
from martcraft.streaming.batches import BatchLog


def run_customer_history_stream(raw_stream: DataFrame, raw_log_path: str, history_path: str,
                                checkpoint: str, available_now: bool = True,
                                max_batches: int | None = None):
    """Start (or resume) the stream that folds arriving extracts into the history."""
    spark = raw_stream.sparkSession
    raw_log = BatchLog(spark, raw_log_path, schemas.RAW_CUSTOMERS)
    store = CustomerHistoryStore(spark, history_path)
    seen = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.take(raw_log.write_batch(batch, batch_id), raw_log.read(before=batch_id))
        seen.append(batch_id)

    writer = (raw_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(seen) < max_batches:
            query.awaitTermination(0.2)
        query.stop()
    return query


def read_raw_customer_stream(spark: SparkSession, landing: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Stream of raw CRM rows from Parquet extract files dropped into ``landing``."""
    return (spark.readStream.schema(schemas.RAW_CUSTOMERS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
