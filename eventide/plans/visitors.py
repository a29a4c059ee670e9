"""How many visitors are on the site at once, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import window_start
from eventide.operators.windows import sessions
from eventide.sources.tables import clicks

SESSION_GAP = 1_800_000
MINUTE, HOUR = 60_000, 3_600_000


def online_visitors(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Per minute, the sessions online, started and ended.

    A session is online from the minute of its first click to that of its last.  It is
    cut at full hours, and equal pieces are counted before they are spread over their
    minutes.  An hour has fewer than 2,000 different pieces, however many sessions, and
    no running total over all minutes is needed.
    """
    # Copies of a click lie within the same session and change none of its ends.
    c = clicks(spark, data_dir).where("user_name is not null and ts_ms is not null").select("user_name", "ts_ms")
    spans = sessions(c, "user_name", "ts_ms", gap_ms).select(
        window_start("session_start_ms", MINUTE).alias("first"), window_start(F.col("session_end_ms") - gap_ms, MINUTE).alias("last"))
    hours = F.sequence(window_start("first", HOUR), window_start("last", HOUR), F.lit(HOUR))
    pieces = (spans.withColumn("hour", F.explode(hours))
              .groupBy(F.greatest("first", "hour").alias("from"), F.least("last", F.col("hour") + (HOUR - MINUTE)).alias("to"))
              .agg(F.count(F.lit(1)).alias("online"), F.count_if(F.col("first") >= F.col("hour")).alias("started"),
                   F.count_if(F.col("last") < F.col("hour") + HOUR).alias("ended")))
    minutes = pieces.withColumn("minute_start_ms", F.explode(F.sequence("from", "to", F.lit(MINUTE))))
    return minutes.groupBy("minute_start_ms").agg(
        F.sum("online").alias("online"),
        F.sum(F.when(F.col("minute_start_ms") == F.col("from"), F.col("started")).otherwise(0)).alias("started"),
        F.sum(F.when(F.col("minute_start_ms") == F.col("to"), F.col("ended")).otherwise(0)).alias("ended"))


def visitor_retention(spark: SparkSession, data_dir: str, period_ms: int = HOUR) -> DataFrame:
    """For the users first seen in the same period, how many are active in each later one.

    Clicks at time 0 come from broken clocks and are left out.  Each user is reduced to
    the periods with a click, and each cohort to one count per period, before anything
    is looked up across periods."""
    active = (clicks(spark, data_dir).where("user_name is not null and ts_ms <> 0")
              .select("user_name", window_start("ts_ms", period_ms).alias("period_ms")).distinct())
    cohort = active.withColumn("cohort_start_ms", F.min("period_ms").over(Window.partitionBy("user_name")))
    after = F.expr(f"(period_ms - cohort_start_ms) div {period_ms}")
    counts = cohort.groupBy("cohort_start_ms", after.alias("periods_after")).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max(F.when(F.col("periods_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_start_ms"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort_start_ms", "periods_after", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("share"))


ONLINE_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
g AS (SELECT min(ts_ms) - ((min(ts_ms) % 60000) + 60000) % 60000 AS a, max(ts_ms) - ((max(ts_ms) % 60000) + 60000) % 60000 AS z
      FROM s GROUP BY user_name, sid),
m AS (SELECT a, z, unnest(range(a, z + 1, 60000)) AS minute_start_ms FROM g)
SELECT minute_start_ms, count(*) AS online, count(*) FILTER (WHERE a = minute_start_ms) AS started,
       count(*) FILTER (WHERE z = minute_start_ms) AS ended
FROM m GROUP BY minute_start_ms
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_name, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS p
           FROM click_events WHERE user_name IS NOT NULL AND ts_ms <> 0),
f AS (SELECT user_name, min(p) AS cohort_start_ms FROM a GROUP BY user_name),
n AS (SELECT cohort_start_ms, count(*) AS cohort_users FROM f GROUP BY cohort_start_ms)
SELECT cohort_start_ms, (p - cohort_start_ms) // 3600000 AS periods_after, cohort_users, count(*) AS users,
       count(*) / cohort_users AS share
FROM a JOIN f USING (user_name) JOIN n USING (cohort_start_ms) GROUP BY cohort_start_ms, p, cohort_users
"""
