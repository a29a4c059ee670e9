"""Stateless row jobs: projections, filters, splits, routing, unions, and
explicit partitioning.  Each is one narrow transformation Spark pipelines
into the scan; routing writes all outputs from a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from eventide.functions.columns import split_drop_trailing
from eventide.operators.partitioning import by_function, by_key, rebalance, with_partition_id
from eventide.runtime import read_written, run_folder, ship_package, write_once
from eventide.sources.tables import clicks, profiles, purchases

CLICK_COLS = ["seq", "user_name", "url", "ts_ms"]


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click mapped to its user and a constant 1 for counting."""
    return clicks(spark, data_dir).select("seq", "user_name", F.lit(1).alias("one"))


def filter_user(spark: SparkSession, data_dir: str, user: str = "vexa_prime") -> DataFrame:
    """Clicks of one user, compared exactly (the predicate reaches the scan)."""
    return clicks(spark, data_dir).filter(F.col("user_name") == F.lit(user)).select(*CLICK_COLS)


def table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and url through the expression API; the scan reads two columns."""
    return clicks(spark, data_dir).select("user_name", "url")


def flat_map_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated interest token, with its 1-based position."""
    p = profiles(spark, data_dir).select("user_name", "interests")
    return p.select("user_name", F.posexplode(split_drop_trailing("interests", ","))).select(
        "user_name", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("token"))


HOT_ROUTES = (("vexa_prime", "hot_a"), ("kolt_runner", "hot_b"))


def route_column(user_col: str = "user_name", rules=HOT_ROUTES, default: str = "main"):
    """First matching rule wins; everything else, null users included, goes
    to ``default``."""
    expr = None
    for user, route in rules:
        cond = F.col(user_col) == F.lit(user)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr.otherwise(F.lit(default))


def split_side_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every click to exactly one output and write each route to its own
    folder (``route=<name>``) in one pass over the input; returns all routed
    rows read back."""
    routed = clicks(spark, data_dir).withColumn("route", route_column())
    target = out_dir or run_folder(spark, "split_side_outputs")
    write_once(routed, target, ["route"])
    back = read_written(spark, target, routed.schema)
    return back.select(*CLICK_COLS, "route")


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and purchases merged into one click-shaped stream, duplicates kept."""
    c = clicks(spark, data_dir).select(F.lit("click").alias("source"), "user_name", "url", "ts_ms")
    p = purchases(spark, data_dir).select(F.lit("purchase").alias("source"), "user_name", "url", "ts_ms")
    return c.unionByName(p)


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and purchases mapped to one shared event type."""
    c = clicks(spark, data_dir).select(F.lit("click").alias("kind"), F.col("seq").alias("event_id"),
                                       "user_name", "url", "ts_ms",
                                       F.lit(None).cast("long").alias("amount_cents"))
    p = purchases(spark, data_dir).select(F.lit("purchase").alias("kind"), F.col("purchase_id").alias("event_id"),
                                          "user_name", "url", "ts_ms", "amount_cents")
    return c.unionByName(p)


def partition_by_key(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """All clicks of a user (null included) placed in one partition."""
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_partition_id(by_key(clicks(spark, data_dir), "user_name", n)).select(*CLICK_COLS, "partition_id")


def partition_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click placed in partition ``seq mod 2`` of exactly two."""
    df = by_function(clicks(spark, data_dir), F.pmod(F.col("seq"), F.lit(2)), 2)
    return with_partition_id(df).select(*CLICK_COLS, "partition_id")


def partition_rebalance(spark: SparkSession, data_dir: str, num_partitions: int = 16) -> DataFrame:
    """Rows per partition after spreading the skewed clicks evenly."""
    df = with_partition_id(rebalance(clicks(spark, data_dir).select("seq"), num_partitions))
    return df.groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"))


_RICH_OUT = StructType([StructField("seq", LongType()), StructField("ts_ms", LongType()),
                        StructField("task_index", IntegerType())])


class TaskResource:
    """Per-task setup and teardown around a map function.

    ``open`` runs once per task before its first row and ``close`` once after
    its last, the place to create a client, load a model or open a
    connection that every row of the task reuses.
    """

    def __init__(self, task_index: int):
        self.task_index = task_index
        self.rows = 0

    def open(self) -> "TaskResource":
        return self

    def close(self) -> None:
        self.rows = -1


def _map_with_setup(batches):
    """Map each click to its event time with the task's resource open."""
    import pyarrow as pa
    from pyspark import TaskContext

    ctx = TaskContext.get()
    resource = TaskResource(ctx.partitionId() if ctx is not None else 0).open()
    try:
        for batch in batches:
            resource.rows += batch.num_rows
            index = pa.array([resource.task_index] * batch.num_rows, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, index], ["seq", "ts_ms", "task_index"])
    finally:
        resource.close()


def rich_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click mapped to its event time inside a per-task function with
    setup, teardown and task index (Arrow batches, not single rows)."""
    ship_package(spark)
    return clicks(spark, data_dir).select("seq", "ts_ms").mapInArrow(_map_with_setup, _RICH_OUT)


MAP_PROJECT_SQL = "SELECT seq, user_name, CAST(1 AS INTEGER) AS one FROM click_events"
FILTER_USER_SQL = "SELECT seq, user_name, url, ts_ms FROM click_events WHERE user_name = 'vexa_prime'"
TABLE_SELECT_SQL = "SELECT user_name, url FROM click_events"
FLAT_MAP_SPLIT_SQL = r"""
WITH p AS (
  SELECT user_name, interests, regexp_replace(interests, ',+$', '') AS body FROM user_profiles
  WHERE interests IS NOT NULL),
t AS (
  SELECT user_name, CASE WHEN interests = '' THEN [''] WHEN body = '' THEN []::VARCHAR[]
         ELSE string_split(body, ',') END AS toks FROM p)
SELECT user_name, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""
SPLIT_SIDE_OUTPUTS_SQL = """
SELECT seq, user_name, url, ts_ms,
       CASE WHEN user_name = 'vexa_prime' THEN 'hot_a' WHEN user_name = 'kolt_runner' THEN 'hot_b'
            ELSE 'main' END AS route
FROM click_events
"""
UNION_STREAMS_SQL = """
SELECT 'click' AS source, user_name, url, ts_ms FROM click_events
UNION ALL SELECT 'purchase', user_name, url, ts_ms FROM purchase_events
"""
CONNECT_CO_MAP_SQL = """
SELECT 'click' AS kind, seq AS event_id, user_name, url, ts_ms, CAST(NULL AS BIGINT) AS amount_cents FROM click_events
UNION ALL SELECT 'purchase', purchase_id, user_name, url, ts_ms, amount_cents FROM purchase_events
"""
