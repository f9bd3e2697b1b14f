"""CSV extracts: ingestion of delivered files and export of marts.

Delivered extract files are read with declared all-text schemas (never
inferred), so prices such as ``$1,299.99`` and padded ids survive unchanged;
staging parses them later.

Daily order files and monthly CRM files arrive in a landing folder and are
appended to the raw table by a Structured Streaming job run with the
``availableNow`` trigger.  The stream's checkpoint remembers which files were
read and the file sink commits each batch atomically through its metadata log,
so a file is appended exactly once even if a run stops part-way and is
restarted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martcraft import schemas

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# File names of the landing folders and what they carry.
ORDER_FILE_PATTERN = r"orders_(\d{14})\.csv$"
CUSTOMER_FILE_PATTERN = r"customers_(\d{4}-\d{2}-\d{2})\.csv$"


def _empty_to_null(df: DataFrame, columns) -> DataFrame:
    """An empty field and an absent value both become NULL; other text is kept as is."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def read_csv_extract(spark: SparkSession, path, schema: StructType) -> DataFrame:
    """Batch read of headered CSV extract files with a declared schema."""
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return _empty_to_null(df, _text_fields(schema))


def _text_fields(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.dataType.typeName() == "string"]


def _file_name() -> Column:
    return F.col("_metadata.file_name")


def _ingest_stream(spark: SparkSession, landing: str, schema: StructType, stamp: Column,
                   raw_table: str, checkpoint: str) -> DataFrame:
    stream = (spark.readStream.options(**CSV_OPTIONS).schema(schema)
              .option("pathGlobFilter", "*.csv").csv(landing))
    rows = _empty_to_null(stream, _text_fields(schema))
    rows = rows.select(*[f.name for f in schema.fields], stamp)
    query = (rows.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(raw_table))
    query.awaitTermination()
    return spark.read.parquet(raw_table)


def ingest_order_files(spark: SparkSession, landing: str, raw_table: str,
                       checkpoint: str) -> DataFrame:
    """Append new ``orders_yyyyMMddHHmmss.csv`` files to the raw order table.

    ``loaded_at`` comes from the file name.  Returns the whole raw table.
    """
    stamp = F.to_timestamp_ntz(F.regexp_extract(_file_name(), ORDER_FILE_PATTERN, 1),
                               F.lit("yyyyMMddHHmmss")).alias("loaded_at")
    return _ingest_stream(spark, landing, schemas.ORDER_EXTRACT_TEXT, stamp, raw_table,
                          checkpoint)


def ingest_customer_files(spark: SparkSession, landing: str, raw_table: str,
                          checkpoint: str) -> DataFrame:
    """Append new ``customers_yyyy-MM-dd.csv`` files to the raw customer table.

    ``extract_date`` comes from the file name.  Returns the whole raw table.
    """
    stamp = F.to_date(F.regexp_extract(_file_name(), CUSTOMER_FILE_PATTERN, 1),
                      "yyyy-MM-dd").alias("extract_date")
    return _ingest_stream(spark, landing, schemas.CUSTOMER_EXTRACT_TEXT, stamp, raw_table,
                          checkpoint)


def load_catalog(spark: SparkSession, csv_path: str, raw_table: str) -> DataFrame:
    """Replace the raw catalog table in full from a headered (CRLF) CSV extract."""
    rows = read_csv_extract(spark, csv_path, schemas.PRODUCT_EXTRACT_TEXT)
    rows.write.mode("overwrite").parquet(raw_table)
    return spark.read.parquet(raw_table)


def money_text(c: str) -> Column:
    """A money amount as text with exactly two decimals (NULL stays NULL)."""
    return F.col(c).cast("decimal(38,2)").cast("string")


def export_csv(df: DataFrame, path: str, money_columns=(), date_columns=()) -> None:
    """Write ``df`` as headered UTF-8 CSV, replacing any earlier export.

    Dates are written as ``yyyy-MM-dd`` and money with two decimals; a NULL is
    an empty field.  Spaces are written as they are.
    """
    out = df.select(*[money_text(c).alias(c) if c in money_columns
                      else F.date_format(c, "yyyy-MM-dd").alias(c) if c in date_columns
                      else F.col(c) for c in df.columns])
    (out.write.mode("overwrite")
     .options(header="true", quote='"', escape='"', encoding="UTF-8",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))
