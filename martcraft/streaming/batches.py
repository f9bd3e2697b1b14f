"""Rows kept per micro-batch, so that a replayed batch replaces what it wrote before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martcraft.sources.tables import list_names, path_exists

PREFIX = "batch_id="


class BatchLog:
    """A table with one folder per micro-batch; only complete folders are read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write (or, on replay, rewrite) one batch; returns the rows as stored."""
        path = f"{self.path}/{PREFIX}{batch_id:012d}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches before the one numbered ``before``."""
        names = [n for n in list_names(self.spark, self.path) if n.startswith(PREFIX)
                 and (before is None or int(n.removeprefix(PREFIX)) < before)
                 and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{n}" for n in names])
