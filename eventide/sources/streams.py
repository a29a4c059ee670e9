"""Unbounded sources: watched text folders, Kafka topics and the synthetic
click generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.indexing import with_dense_index


def text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files in ``folder``, one row per line (``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Frames of one Kafka topic (key, value, topic, partition, offset,
    timestamp, timestampType).  Offsets are tracked in the query checkpoint;
    a fresh query starts at ``starting_offsets``.  Needs the Spark Kafka
    connector on the classpath."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "true")
            .load())


def generated_click_stream(spark: SparkSession, users: DataFrame, urls: DataFrame, seed: int,
                           rows_per_second: int = 1000, producers: int = 3,
                           start_ms: int = 1_772_409_600_000) -> DataFrame:
    """Synthetic clicks from ``producers`` parallel producers; a micro-batch holds one
    second of ``rows_per_second`` rows.

    The micro-batch rate source numbers rows 0, 1, 2, ... across restarts (its
    offset lives in the checkpoint), so seq continues after a restart without
    repeating.  Users and urls are drawn with a hash of (seq, seed) and looked
    up in the densely numbered value tables (a stream-static join).
    """
    # The numbered value tables are written to the checkpoint folder once, so
    # the streaming plan joins plain files (and restarts see the same numbers).
    u = with_dense_index(users.select("user_name").distinct(), "user_name", "_ui").checkpoint()
    p = with_dense_index(urls.select("url").distinct(), "url", "_pi").checkpoint()
    n_users, n_urls = u.count(), p.count()
    src = (spark.readStream.format("rate-micro-batch")
           .option("rowsPerBatch", str(rows_per_second)).option("advanceMillisPerBatch", "1000")
           .option("numPartitions", str(producers)).load())
    rows = src.select((F.col("value") + 1).alias("seq"), F.spark_partition_id().alias("producer_id"))
    rows = rows.select(
        "seq", "producer_id",
        F.pmod(F.xxhash64(F.col("seq"), F.lit(seed), F.lit("user")), F.lit(n_users)).alias("_ui"),
        F.pmod(F.xxhash64(F.col("seq"), F.lit(seed), F.lit("url")), F.lit(n_urls)).alias("_pi"),
        (F.lit(start_ms) + (F.col("seq") - 1) * F.lit(1000)).alias("ts_ms"))
    return rows.join(u, "_ui").join(p, "_pi").select("seq", "producer_id", "user_name", "url", "ts_ms")
