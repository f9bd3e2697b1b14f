"""Session helpers.

Every job runs on a plain ``SparkSession``.  ``build_session`` creates one with
the settings the jobs are tuned for; ``prepare_session`` applies the settings
that results and memory depend on to a session someone else created.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that change results, so every session must carry them.
REQUIRED_CONF = {
    # Timestamps in the extracts carry no zone; pin the zone so that no
    # daylight-saving rule can move a parsed wall-clock time.
    "spark.sql.session.timeZone": "UTC",
}

# Up to this size of its partitions, the smaller side of a join is hashed. Above it, and with
# Spark's default of zero, both sides are sorted, so that one task sorts all order lines of the
# largest customer. Spark heeds it only from the advisory partition size on.
HASH_JOIN_SIZE = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# What one task reads of the extracts. It sorts these rows to keep one copy of each line, and they
# take about ten times their compressed size; with Spark's default of 128 MB they spill to disk.
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
SPLIT_MB = 32

# Settings for throughput at scale: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones
# (one customer places about a tenth of all order lines).
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    SPLIT_SIZE: f"{SPLIT_MB}m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "martcraft",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the martcraft jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**TUNING_CONF, **REQUIRED_CONF}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that results and memory depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(HASH_JOIN_SIZE) in ("0", "0b"):
        spark.conf.set(HASH_JOIN_SIZE, spark.conf.get(PARTITION_SIZE))
    if spark.conf.get(SPLIT_SIZE).lower() in ("134217728b", "134217728", "128m", "128mb"):
        spark.conf.set(SPLIT_SIZE, f"{SPLIT_MB}m")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for intermediate tables, named by ``spark.checkpoint.dir``.

    Only when the session names none is ``fallback`` installed in its place; a
    local session may go without both and then uses its warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = (spark.conf.get("spark.checkpoint.dir", None)
              or sc.getConf().get("spark.checkpoint.dir", None) or fallback)
    if not folder:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"{warehouse_dir(spark).rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live, with its file system."""
    return spark.conf.get("spark.sql.warehouse.dir")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, kept as Parquet in the shared checkpoint folder.

    Cuts the lineage like a checkpoint, but later reads still prune columns and
    push filters down, and survive the loss of any executor.  The folder is new
    for each call and goes when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.option("compression", "zstd").parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A path that nothing uses yet, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove what was written at a :func:`scratch_path` when the application ends."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
