"""Ingest jobs: curated click table, line parsing with a quarantine, the
labelled sink, feed-health report, and the seeded click generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import utc_day
from eventide.operators.indexing import with_dense_index
from eventide.operators.parsing import parse_lines
from eventide.operators.watermark import max_before
from eventide.runtime import read_written, run_folder, write_once
from eventide.sources.tables import clicks, read_table

CLICK_COLS = ["seq", "user_name", "url", "ts_ms"]


def curate_clicks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw clicks into (curated, rejects), one row per distinct seq.

    A message is valid when user, url and time are all present; values are
    kept exactly as sent.  Curated rows gain ``ts`` (UTC, millisecond
    precision) and ``event_date``.
    """
    msgs = raw.dropDuplicates(["seq"])
    valid = F.col("user_name").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull()
    curated = (msgs.filter(valid)
               .withColumn("ts", F.timestamp_millis("ts_ms"))
               .withColumn("event_date", utc_day("ts_ms")))
    rejects = msgs.filter(~valid)
    return curated, rejects


def scan_click_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate the raw click table and write it partitioned by event date, with
    incomplete messages in a separate rejects table.

    Each table is written once: a rerun into the same folder after a stop
    finds the finished tables and keeps them, and an interrupted write leaves
    no rows behind, so no seq appears twice.  Returns the curated table as read
    back from storage.
    """
    curated, rejects = curate_clicks(clicks(spark, data_dir))
    target = out_dir or run_folder(spark, "scan_click_events")
    write_once(curated, f"{target}/clicks", ["event_date"])
    write_once(rejects, f"{target}/rejects")
    back = read_written(spark, f"{target}/clicks", curated.schema)
    return back.select(*CLICK_COLS, "ts")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines exactly as stored, one row per line."""
    return read_table(spark, data_dir, "text_lines").select("line_id", "file_name", "line_no", "value")


def parse_click_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Parse ``user, url, epoch_ms`` lines; parsed clicks go to one table and
    rejected lines, with their raw text, to a quarantine table.  Returns one
    row per input line, read back from both tables.  With ``strict=True`` a
    malformed line fails the job instead (checked before anything is
    written)."""
    lines = read_table(spark, data_dir, "click_lines")
    parsed = parse_lines(lines.select("seq", "input_name", "value", F.col("value").alias("raw")))
    if strict:
        bad = parsed.filter("NOT ok").count()
        if bad:
            raise ValueError(f"{bad} malformed click lines")
    target = out_dir or run_folder(spark, "parse_click_lines")
    typed = parsed.filter("ok").select("seq", "input_name", "user_name", "url", "ts_ms")
    rejected = parsed.filter("NOT ok").select("seq", "input_name", F.col("raw").alias("value"))
    write_once(typed, f"{target}/clicks")
    write_once(rejected, f"{target}/quarantine")
    good = read_written(spark, f"{target}/clicks", typed.schema).select(
        "seq", "input_name", F.lit(True).alias("ok"), "user_name", "url", "ts_ms")
    bad = read_written(spark, f"{target}/quarantine", rejected.schema).select(
        "seq", "input_name", F.lit(False).alias("ok"), F.lit(None).cast("string").alias("user_name"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("long").alias("ts_ms"))
    return good.unionByName(bad)


def sink_labelled(spark: SparkSession, data_dir: str, label: str = "clicks",
                  out_dir: str | None = None) -> DataFrame:
    """Every click under a fixed label, written to a Parquet folder; returns
    the folder's content."""
    out = clicks(spark, data_dir).select(F.lit(label).alias("label"), *CLICK_COLS)
    target = out_dir or run_folder(spark, "sink_labelled")
    write_once(out, target)
    return read_written(spark, target, out.schema)


def click_quality_report(spark: SparkSession, data_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """One-row health summary of the raw click feed.

    The row count comes from a plain count; messages are the arrivals left
    after the watermark prefix collapses copies of a seq (in the prefix's own
    shuffle), and everything else is one global aggregate of those.
    """
    raw = clicks(spark, data_dir)
    rows = raw.count()
    msgs = max_before(raw, "seq", {"_max_before": F.col("ts_ms")}, copies=True)
    late = F.col("ts_ms") < F.col("_max_before") - F.lit(delay_ms)
    return msgs.agg(
        F.lit(rows).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.lit(rows) - F.count(F.lit(1))).cast("long").alias("replays"),
        F.count_if(F.col("user_name").isNull()).alias("null_user"),
        F.count_if(F.col("url").isNull()).alias("null_url"),
        F.count_if(F.col("ts_ms").isNull()).alias("null_ts"),
        F.count_if(F.col("ts_ms") == 0).alias("zero_ts"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))


DEFAULT_START_MS = 1_772_409_600_000


def synthetic_clicks(spark: SparkSession, users: DataFrame, urls: DataFrame, n: int,
                     seed: int, start_ms: int = DEFAULT_START_MS, first_seq: int = 1) -> DataFrame:
    """Clicks ``first_seq .. first_seq + n - 1``, one per second of event time.

    User and url are drawn uniformly with a hash of (seq, seed), so the rows
    depend only on the seed, n and the two value tables - not on the number
    of partitions or workers.  Value tables are numbered densely in sorted
    order and joined by number; small ones are broadcast by adaptive
    execution.
    """
    u = with_dense_index(users.select("user_name").distinct(), "user_name", "_ui")
    p = with_dense_index(urls.select("url").distinct(), "url", "_pi")
    n_users = u.count()
    n_urls = p.count()
    base = spark.range(first_seq, first_seq + n).withColumnRenamed("id", "seq")
    draw_u = F.pmod(F.xxhash64(F.col("seq"), F.lit(seed), F.lit("user")), F.lit(n_users))
    draw_p = F.pmod(F.xxhash64(F.col("seq"), F.lit(seed), F.lit("url")), F.lit(n_urls))
    rows = base.select("seq", draw_u.alias("_ui"), draw_p.alias("_pi"),
                       (F.lit(start_ms) + (F.col("seq") - F.lit(1)) * F.lit(1000)).alias("ts_ms"))
    return rows.join(u, "_ui").join(p, "_pi").select("seq", "user_name", "url", "ts_ms")


def generate_clicks(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 42,
                    start_ms: int = DEFAULT_START_MS) -> DataFrame:
    """A seeded, reproducible table of ``n`` synthetic clicks drawn from the
    profile and page catalog tables."""
    return synthetic_clicks(spark, read_table(spark, data_dir, "user_profiles"),
                            read_table(spark, data_dir, "page_catalog"), n, seed, start_ms)


SCAN_CLICK_EVENTS_SQL = """
SELECT DISTINCT seq, user_name, url, ts_ms, make_timestamp(ts_ms * 1000) AS ts
FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
"""

SCAN_TEXT_LINES_SQL = "SELECT line_id, file_name, line_no, value FROM text_lines"

PARSE_CLICK_LINES_SQL = r"""
WITH f AS (
  SELECT seq, input_name, string_split(value, ',') AS parts FROM click_lines),
g AS (
  SELECT seq, input_name, len(parts) AS n,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM f),
h AS (
  SELECT *, n >= 3 AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL AS ok FROM g)
SELECT seq, input_name, ok, CASE WHEN ok THEN u END AS user_name, CASE WHEN ok THEN l END AS url,
       CASE WHEN ok THEN TRY_CAST(t AS BIGINT) END AS ts_ms
FROM h
"""

SINK_LABELLED_SQL = "SELECT 'clicks' AS label, seq, user_name, url, ts_ms FROM click_events"

CLICK_QUALITY_REPORT_SQL = """
WITH m AS (
  SELECT seq, count(*) AS copies, any_value(user_name) AS user_name, any_value(url) AS url,
         any_value(ts_ms) AS ts_ms, count(user_name) AS cu, count(url) AS cl, count(ts_ms) AS ct
  FROM click_events GROUP BY seq),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM m)
SELECT CAST(sum(copies) AS BIGINT) AS rows, count(*) AS messages, CAST(sum(copies) - count(*) AS BIGINT) AS replays,
       count(*) FILTER (WHERE cu = 0) AS null_user, count(*) FILTER (WHERE cl = 0) AS null_url,
       count(*) FILTER (WHERE ct = 0) AS null_ts, count(*) FILTER (WHERE ts_ms = 0) AS zero_ts,
       count(*) FILTER (WHERE ts_ms < mb - 2000) AS late_rows
FROM w
"""
