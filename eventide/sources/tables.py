"""Explicit schemas and readers for the web-shop click tables.

Every reader passes an explicit schema, so a drifting file fails loudly
instead of silently changing column types, and Spark never samples files to
infer one.  Tables are stored as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CLICK_EVENTS = _schema(("seq", LongType()), ("user_name", StringType()),
                       ("url", StringType()), ("ts_ms", LongType()))
PURCHASE_EVENTS = _schema(("purchase_id", LongType()), ("seq", LongType()),
                          ("user_name", StringType()), ("url", StringType()),
                          ("ts_ms", LongType()), ("amount_cents", LongType()),
                          ("currency", StringType()))
CART_UPDATES = _schema(("seq", LongType()), ("user_name", StringType()),
                       ("quantity", IntegerType()), ("item_ref", StringType()))
CLICK_LINES = _schema(("seq", LongType()), ("input_name", StringType()),
                      ("value", StringType()))
KAFKA_MESSAGES = _schema(("key", BinaryType()), ("value", BinaryType()),
                         ("topic", StringType()), ("partition", IntegerType()),
                         ("offset", LongType()), ("timestamp", TimestampType()),
                         ("timestampType", IntegerType()))
TEXT_LINES = _schema(("line_id", LongType()), ("file_name", StringType()),
                     ("line_no", IntegerType()), ("value", StringType()))
USER_PROFILES = _schema(("user_name", StringType()), ("segment", StringType()),
                        ("country", StringType()), ("signup_ms", LongType()),
                        ("interests", StringType()))
PAGE_CATALOG = _schema(("url", StringType()), ("category", StringType()),
                       ("title", StringType()))
ALERT_RULES = _schema(("rule_id", LongType()), ("category", StringType()),
                      ("window_seconds", IntegerType()), ("max_views", LongType()),
                      ("severity", StringType()), ("enabled", BooleanType()))

SCHEMAS: dict[str, StructType] = {
    "click_events": CLICK_EVENTS,
    "purchase_events": PURCHASE_EVENTS,
    "cart_updates": CART_UPDATES,
    "click_lines": CLICK_LINES,
    "kafka_messages": KAFKA_MESSAGES,
    "text_lines": TEXT_LINES,
    "user_profiles": USER_PROFILES,
    "page_catalog": PAGE_CATALOG,
    "alert_rules": ALERT_RULES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table.

    In production each table is a folder (``<data_dir>/<name>.parquet/``)
    that receives new files; every new file is read once and progress lives
    in the query's checkpoint.  When the table is a single file, the parent
    folder is watched for files with exactly that name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_events")


def carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_updates")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_catalog")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``num_partitions`` parallel range queries on
    ``partition_column`` (one connection per task), for joining as a
    dimension instead of querying the database once per row."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (a file, folder or glob), one row per line in
    ``value``, unparsed; files are split across tasks by size."""
    return spark.read.text(path)
