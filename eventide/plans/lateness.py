"""Watermarks and late data, audited per arrival.

Arrival order is ``seq``; replayed copies of one arrival are kept once.  The
watermark a row meets is the largest event time over earlier arrivals minus
the allowed disorder minus 1 ms.  Rows whose window (plus grace) had closed
under that watermark are late: they are left out of the window counts and can
be diverted to a side table instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import window_start
from eventide.operators.parsing import parse_lines
from eventide.operators.watermark import accepted_by_window, max_before, watermark_on_arrival
from eventide.runtime import read_written, run_folder, write_once
from eventide.sources.tables import clicks, read_table

DELAY_MS = 2_000
MINUTE = 60_000
GRACE_MS = 60_000


def event_time_watermark(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per arrival: the watermark in force and whether the click was late.
    Replayed copies are collapsed inside the watermark's own shuffle."""
    df = watermark_on_arrival(clicks(spark, data_dir).select("seq", "ts_ms"), "seq", "ts_ms", delay_ms,
                              copies=True)
    return df.select("seq", "ts_ms", "watermark_ms",
                     (F.col("ts_ms") <= F.col("watermark_ms")).alias("is_late"))


def _with_acceptance(spark: SparkSession, data_dir: str, size_ms: int, grace_ms: int) -> DataFrame:
    df = watermark_on_arrival(clicks(spark, data_dir), "seq", "ts_ms", DELAY_MS, copies=True)
    df = df.filter(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    return (df.withColumn("window_start_ms", window_start("ts_ms", size_ms))
              .withColumn("_accepted", accepted_by_window("ts_ms", "watermark_ms", size_ms, grace_ms)))


def window_allowed_lateness(spark: SparkSession, data_dir: str, size_ms: int = MINUTE,
                            grace_ms: int = GRACE_MS) -> DataFrame:
    """Views per url per minute counting rows that arrive late but within the
    grace period (the window's result is revised for them)."""
    ok = _with_acceptance(spark, data_dir, size_ms, grace_ms).filter("_accepted")
    return (ok.groupBy("url", "window_start_ms")
              .agg(F.count(F.lit(1)).alias("views"))
              .select("url", "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                      "views"))


def late_rows(classified: DataFrame) -> DataFrame:
    return (classified.filter(~F.col("_accepted"))
            .select("seq", "user_name", "url", "ts_ms", "window_start_ms", "watermark_ms"))


def late_side_output(spark: SparkSession, data_dir: str, size_ms: int = MINUTE,
                     grace_ms: int = GRACE_MS, out_dir: str | None = None) -> DataFrame:
    """Clicks that missed their window (plus grace), written to a side table
    instead of being dropped; returns the side table."""
    late = late_rows(_with_acceptance(spark, data_dir, size_ms, grace_ms))
    target = out_dir or run_folder(spark, "late_side_output")
    write_once(late, target)
    return read_written(spark, target, late.schema)


INPUT_DELAYS = {"alpha": 2_000, "beta": 5_000}


def union_watermark(spark: SparkSession, data_dir: str, delays: dict[str, int] | None = None) -> DataFrame:
    """Per parsed line of the merged inputs: the combined watermark, i.e. the
    smallest of the inputs' own watermarks, null until every input has had a
    row."""
    delays = delays or INPUT_DELAYS
    parsed = parse_lines(read_table(spark, data_dir, "click_lines")).filter("ok")
    maxes = {f"_max_{i}": F.when(F.col("input_name") == F.lit(name), F.col("ts_ms"))
             for i, name in enumerate(delays)}
    df = max_before(parsed.select("seq", "input_name", "ts_ms"), "seq", maxes)
    marks = [F.col(f"_max_{i}") - F.lit(d + 1) for i, d in enumerate(delays.values())]
    all_seen = None
    for i in range(len(delays)):
        c = F.col(f"_max_{i}").isNotNull()
        all_seen = c if all_seen is None else all_seen & c
    combined = F.when(all_seen, F.least(*marks)) if len(marks) > 1 else marks[0]
    return df.select("seq", "input_name", "ts_ms", combined.alias("watermark_ms"))


_ARRIVALS = """
WITH d AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm FROM d)
"""

EVENT_TIME_WATERMARK_SQL = _ARRIVALS + """
SELECT seq, ts_ms, wm AS watermark_ms, ts_ms <= wm AS is_late FROM m
"""

_ACCEPTANCE = _ARRIVALS + """
, j AS (
  SELECT *, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start_ms FROM m
  WHERE url IS NOT NULL AND ts_ms IS NOT NULL)
, k AS (SELECT *, (wm IS NULL OR window_start_ms + 60000 + 60000 - 1 > wm) AS accepted FROM j)
"""

WINDOW_ALLOWED_LATENESS_SQL = _ACCEPTANCE + """
SELECT url, window_start_ms, window_start_ms + 60000 AS window_end_ms, count(*) AS views
FROM k WHERE accepted GROUP BY url, window_start_ms
"""

WINDOW_REVISIONS_SQL = _ACCEPTANCE + """
, n AS (
  SELECT url, window_start_ms, count(*) FILTER (wm IS NULL OR window_start_ms + 59999 > wm) AS on_time, count(*) AS views
  FROM k WHERE accepted GROUP BY url, window_start_ms)
, r AS (
  SELECT url, window_start_ms, greatest(on_time, 1) AS first_views, unnest(range(0, views - greatest(on_time, 1) + 1)) AS revision FROM n)
SELECT url, window_start_ms, window_start_ms + 60000 AS window_end_ms, revision, '-U' AS op, first_views + revision - 1 AS views
FROM r WHERE revision > 0
UNION ALL
SELECT url, window_start_ms, window_start_ms + 60000, revision, CASE revision WHEN 0 THEN '+I' ELSE '+U' END, first_views + revision FROM r
"""

LATE_SIDE_OUTPUT_SQL = _ACCEPTANCE + """
SELECT seq, user_name, url, ts_ms, window_start_ms, wm AS watermark_ms FROM k WHERE NOT accepted
"""

UNION_WATERMARK_SQL = r"""
WITH f AS (SELECT seq, input_name, string_split(value, ',') AS parts FROM click_lines),
g AS (
  SELECT seq, input_name, len(parts) AS n,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM f),
p AS (
  SELECT seq, input_name, TRY_CAST(t AS BIGINT) AS ts_ms FROM g
  WHERE n >= 3 AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
m AS (
  SELECT seq, input_name, ts_ms,
         max(CASE WHEN input_name = 'alpha' THEN ts_ms END) OVER w - 2001 AS wa,
         max(CASE WHEN input_name = 'beta' THEN ts_ms END) OVER w - 5001 AS wb
  FROM p WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, input_name, ts_ms, CASE WHEN wa IS NOT NULL AND wb IS NOT NULL THEN least(wa, wb) END AS watermark_ms
FROM m
"""
