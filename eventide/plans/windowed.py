"""Event-time window metrics over clicks: tumbling, sliding, session, early
and evicting windows, per user or over the whole stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventide.operators.window_functions import apply_to_windows
from eventide.operators.windows import (
    sessions, tumbling_count, with_tumbling_window,
)
from eventide.plans.topn import url_views_sliding
from eventide.runtime import ship_package
from eventide.sources.tables import clicks

FIVE_S = 5_000
HOUR = 3_600_000
QUARTER = 900_000
SESSION_GAP = 1_800_000


def _user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(spark, data_dir).filter(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())


def _timed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(spark, data_dir).filter(F.col("ts_ms").isNotNull())


def tumbling_user_pv(spark: SparkSession, data_dir: str, size_ms: int = FIVE_S) -> DataFrame:
    """Page views per user per tumbling event-time window."""
    out = tumbling_count(_user_clicks(spark, data_dir).select("user_name", "ts_ms"),
                         ["user_name"], "ts_ms", size_ms, "pv")
    return out.select("window_start_ms", "window_end_ms", "user_name", "pv")


def tumbling_uv_pv(spark: SparkSession, data_dir: str, size_ms: int = FIVE_S) -> DataFrame:
    """Page views, exact unique visitors and both ratios per window, all users."""
    w = with_tumbling_window(_timed_clicks(spark, data_dir).select("user_name", "ts_ms"),
                             "ts_ms", size_ms)
    agg = w.groupBy("window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv"))
    return agg.select("window_start_ms", "window_end_ms", "pv", "uv",
                      (F.col("uv") / F.col("pv")).alias("uv_per_pv"),
                      F.when(F.col("uv") > 0, F.col("pv") / F.col("uv")).alias("pv_per_uv"))


_APPLY_OUT = StructType([StructField("user_name", StringType()), StructField("window_start_ms", LongType()),
                         StructField("window_end_ms", LongType()), StructField("pv", LongType())])
_PROCESS_OUT = StructType(_APPLY_OUT.fields + [StructField("processed_at", TimestampType())])


def count_per_window(pdf):
    """Window function: receives every row of the windows it is given and
    returns one row per (user, window) with the number of rows received."""
    out = pdf.groupby(["user_name", "window_start_ms"], sort=False).size().reset_index(name="pv")
    out["window_end_ms"] = out["window_start_ms"] + FIVE_S
    return out[["user_name", "window_start_ms", "window_end_ms", "pv"]]


def count_per_window_with_context(pdf):
    """As :func:`count_per_window`, adding the wall-clock evaluation time."""
    import pandas as pd

    out = count_per_window(pdf)
    out["processed_at"] = pd.Timestamp.now(tz="UTC").tz_localize(None)
    return out


def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks of a user's 5 s window handed to a Python window function
    at once; it counts them.  Windows reach Python whole, many per call."""
    ship_package(spark)
    w = with_tumbling_window(_user_clicks(spark, data_dir), "ts_ms", FIVE_S, end=None)
    return apply_to_windows(w.select("user_name", "window_start_ms", "url", "ts_ms"),
                            ["user_name", "window_start_ms"], count_per_window, _APPLY_OUT)


def window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`window_apply`, with window bounds and processing time."""
    ship_package(spark)
    w = with_tumbling_window(_user_clicks(spark, data_dir), "ts_ms", FIVE_S, end=None)
    return apply_to_windows(w.select("user_name", "window_start_ms", "url", "ts_ms"),
                            ["user_name", "window_start_ms"], count_per_window_with_context, _PROCESS_OUT)


def sliding_url_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per url in 10 s windows sliding every 5 s."""
    return url_views_sliding(clicks(spark, data_dir)).select(
        "url", "views", "window_start_ms", "window_end_ms")


def session_user_pv(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Per-user sessions split by more than ``gap_ms`` of inactivity."""
    out = sessions(_user_clicks(spark, data_dir).select("user_name", "ts_ms"),
                   "user_name", "ts_ms", gap_ms)
    return out.select("user_name", "session_start_ms", "session_end_ms", "pv")


def window_all(spark: SparkSession, data_dir: str, size_ms: int = FIVE_S) -> DataFrame:
    """Page views per tumbling window over the whole stream, no key."""
    out = tumbling_count(_timed_clicks(spark, data_dir).select("ts_ms"), [], "ts_ms", size_ms, "pv")
    return out.select("window_start_ms", "window_end_ms", "pv")


def window_early_results(spark: SparkSession, data_dir: str, size_ms: int = HOUR,
                         step_ms: int = QUARTER) -> DataFrame:
    """Per-user partial counts of each window at every step end, for steps
    holding at least one of the user's rows."""
    from pyspark.sql import Window

    w = with_tumbling_window(_user_clicks(spark, data_dir).select("user_name", "ts_ms"),
                             "ts_ms", size_ms)
    w = w.withColumn("step_end_ms", F.col("window_start_ms") + F.lit(step_ms) * (
        F.expr(f"(ts_ms - window_start_ms) div {step_ms}") + F.lit(1)))
    steps = w.groupBy("user_name", "window_start_ms", "window_end_ms", "step_end_ms").agg(
        F.count(F.lit(1)).alias("_n"))
    cum = Window.partitionBy("user_name", "window_start_ms").orderBy("step_end_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return steps.select("user_name", "window_start_ms", "window_end_ms", "step_end_ms",
                        F.sum("_n").over(cum).alias("pv_so_far"))


def window_keep_last(spark: SparkSession, data_dir: str, keep: int = 2,
                     size_ms: int = HOUR) -> DataFrame:
    """Per user and window, only the ``keep`` most recently arrived clicks
    are aggregated (an evictor).

    Copies of one arrival share seq, so ``dense_rank`` over seq (newest
    first) keeps the newest ``keep`` arrivals with their copies; Spark limits
    each group to those ranks on the map side, before the one shuffle.
    ``collect_set`` then drops the copies within the same partitioning.
    """
    from pyspark.sql import Window

    w = with_tumbling_window(_user_clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms"),
                             "ts_ms", size_ms)
    newest = Window.partitionBy("user_name", "window_start_ms").orderBy(F.col("seq").desc())
    last = w.withColumn("_r", F.dense_rank().over(newest)).filter(F.col("_r") <= keep)
    items = F.sort_array(F.collect_set(F.struct("seq", "url")), asc=False)
    out = last.groupBy("user_name", "window_start_ms", "window_end_ms").agg(items.alias("_items"))
    return out.select("user_name", "window_start_ms", "window_end_ms", F.size("_items").cast("long").alias("kept"),
                      F.transform("_items", lambda x: x["url"]).alias("urls"))


def approx_window_uv(spark: SparkSession, data_dir: str, size_ms: int = HOUR,
                     rsd: float = 0.01) -> DataFrame:
    """Exact page views and HyperLogLog++ distinct visitors per window.  Each
    task keeps one fixed-size sketch per window, whatever the user count."""
    w = with_tumbling_window(_timed_clicks(spark, data_dir).select("user_name", "ts_ms"),
                             "ts_ms", size_ms, end=None)
    return w.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("user_name", rsd).cast("long").alias("uv_approx"))


def _win(size: int) -> str:
    return f"ts_ms - ((ts_ms % {size}) + {size}) % {size}"


TUMBLING_USER_PV_SQL = f"""
SELECT {_win(5000)} AS window_start_ms, {_win(5000)} + 5000 AS window_end_ms, user_name, count(*) AS pv
FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL
"""

WINDOW_APPLY_SQL = f"""
SELECT user_name, {_win(5000)} AS window_start_ms, {_win(5000)} + 5000 AS window_end_ms, count(*) AS pv
FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL
"""

TUMBLING_UV_PV_SQL = f"""
WITH a AS (
  SELECT {_win(5000)} AS window_start_ms, count(*) AS pv, count(DISTINCT user_name) AS uv
  FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1)
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, pv, uv,
       uv / pv AS uv_per_pv, CASE WHEN uv > 0 THEN pv / uv END AS pv_per_uv
FROM a
"""

SLIDING_URL_VIEWS_SQL = """
WITH r AS (
  SELECT url, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s
  FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
a AS (SELECT url, s AS ws FROM r UNION ALL SELECT url, s - 5000 FROM r)
SELECT url, count(*) AS views, ws AS window_start_ms, ws + 10000 AS window_end_ms
FROM a GROUP BY url, ws
"""

SESSION_USER_PV_SQL = """
WITH o AS (
  SELECT user_name, ts_ms, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS prev
  FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
s AS (
  SELECT user_name, ts_ms, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_name ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT user_name, min(ts_ms) AS session_start_ms, max(ts_ms) + 1800000 AS session_end_ms, count(*) AS pv
FROM s GROUP BY user_name, sid
"""

WINDOW_ALL_SQL = f"""
SELECT {_win(5000)} AS window_start_ms, {_win(5000)} + 5000 AS window_end_ms, count(*) AS pv
FROM click_events WHERE ts_ms IS NOT NULL GROUP BY ALL
"""

WINDOW_EARLY_RESULTS_SQL = f"""
WITH s AS (
  SELECT user_name, {_win(3600000)} AS ws, ts_ms FROM click_events
  WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
st AS (
  SELECT user_name, ws, ws + 900000 * ((ts_ms - ws) // 900000 + 1) AS step_end_ms, count(*) AS n
  FROM s GROUP BY ALL)
SELECT user_name, ws AS window_start_ms, ws + 3600000 AS window_end_ms, step_end_ms,
       CAST(sum(n) OVER (PARTITION BY user_name, ws ORDER BY step_end_ms
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS pv_so_far
FROM st
"""

WINDOW_KEEP_LAST_SQL = f"""
WITH d AS (
  SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events
  WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
r AS (
  SELECT seq, user_name, url, {_win(3600000)} AS ws,
         row_number() OVER (PARTITION BY user_name, {_win(3600000)} ORDER BY seq DESC) AS rn
  FROM d)
SELECT user_name, ws AS window_start_ms, ws + 3600000 AS window_end_ms, count(*) AS kept,
       list(url ORDER BY seq DESC) AS urls
FROM r WHERE rn <= 2 GROUP BY user_name, ws
"""


def hourly_uv_sketches(clicks_df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per hour: page views and a mergeable HyperLogLog sketch of user names.
    Sketches are small binary values; unions of them give distinct counts
    over any set of hours without reading the clicks again."""
    w = with_tumbling_window(clicks_df.filter(F.col("ts_ms").isNotNull()).select("user_name", "ts_ms"),
                             "ts_ms", HOUR, end=None)
    return w.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("pv"),
                                            F.hll_sketch_agg("user_name", lg_k).alias("uv_sketch"))


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: page views and approximate distinct visitors, merged from
    the hourly sketches (a roll-up that never rescans clicks)."""
    from eventide.functions.columns import utc_day

    hours = hourly_uv_sketches(clicks(spark, data_dir))
    days = hours.groupBy(utc_day("window_start_ms").alias("day")).agg(
        F.sum("pv").alias("pv"), F.hll_union_agg("uv_sketch").alias("_s"))
    return days.select("day", "pv", F.hll_sketch_estimate("_s").alias("uv_approx"))
