"""Stored tables on any Hadoop-compatible file system.

* ``overwrite_table``  replace a table in full (the marts)
* ``append_table``     append rows, creating the table if absent (the audit log)
* ``VersionedTable``   publish each build as a new immutable version folder and
  read the newest complete one (``_SUCCESS`` present).  A job can therefore read
  the current version while writing the next, and a crash part-way through a
  write leaves the previous version current.  One writer at a time is assumed.

Paths are listed through the Hadoop ``FileSystem`` of the session, so local
folders, HDFS and object stores behave alike.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION_DIR = re.compile(r"^v=(\d{8})$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or manifest) atomically enough for one writer."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it as stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` (created on first use) in one write."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A table whose every write is a new version folder ``v=00000001``, ..."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in list_names(self.spark, self.root):
            m = VERSION_DIR.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return out

    def latest(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def next_version(self) -> int:
        names = list_names(self.spark, self.root)
        return max([int(m.group(1)) for m in map(VERSION_DIR.match, names) if m], default=0) + 1

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version; it becomes current only once complete.

        A folder left by an interrupted write has no ``_SUCCESS`` marker; it is
        never read, and the next publish writes past it.
        """
        path = self.version_path(self.next_version())
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
