"""The real-time click warehouse: raw messages, details and a summary, kept current.

Each micro-batch of messages passes four layers:

- ``quarantine``: messages that aren't clicks, with their raw value;
- ``details``: typed clicks with the visitor's country and segment and the page's category;
- ``visits`` and ``visitors``: which users were seen in an hour, and each one's first hour;
- ``summary``: hourly traffic by country and segment.

The summary is never counted anew.  A micro-batch adds what its clicks change: views, users
who are new to an hour, and users whose first hour this is.  A late click can move a
user's first hour, and then takes that user from the hour counted before.  So the work
follows the size of the micro-batch and the hours that it touches, not the history.

Every layer is written once for each micro-batch, so one that is repeated after a restart
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from eventide.functions.columns import window_start
from eventide.operators.joins import join_dimension
from eventide.operators.upsert import read_current, upsert
from eventide.runtime import read_written, run_folder, write_once
from eventide.sources.tables import catalog, profiles
from eventide.streaming import transforms as st
from eventide.streaming.jobs import kafka_frames
from eventide.streaming.runner import run_until_caught_up

HOUR = 3_600_000
GROUP = ["hour_start_ms", "country", "segment"]
VISIT = [*GROUP, "user_name"]
MEASURES = ["views", "product_views", "users", "new_users"]
# Tables by hour are kept by the day.
DAY = "hour_start_ms div 86400000"


def _days(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(F.expr(DAY)).distinct().collect()]


def new_visits(seen: DataFrame, known: DataFrame | None) -> DataFrame:
    """Rows of ``seen`` (one for each group and user) that aren't in ``known``."""
    if known is None:
        return seen
    known = known.select(*(F.col(c).alias(f"_{c}") for c in VISIT))
    return seen.join(known, F.expr(" and ".join(f"{c} <=> _{c}" for c in VISIT)), "left_anti")


def first_visits(seen: DataFrame, known: DataFrame | None) -> DataFrame:
    """Users who are new or were seen in an earlier hour than the one ``known``: their
    ``first`` group, and the one they had ``before``."""
    group = F.struct(*GROUP)
    firsts = seen.groupBy("user_name").agg(F.min(group).alias("first"))
    if known is None:
        return firsts.withColumn("before", F.lit(None).cast(firsts.schema["first"].dataType))
    return firsts.join(known.select("user_name", F.col("first").alias("before")), "user_name", "left").where(
        "before is null or first.hour_start_ms < before.hour_start_ms")


def summary_changes(seen: DataFrame, visits: DataFrame, firsts: DataFrame) -> DataFrame:
    """What a micro-batch adds to each group of the summary, and takes from it."""
    def changes(rows: DataFrame, group: str, **given: str) -> DataFrame:
        return rows.selectExpr(*(f"{group}{c} as {c}" for c in GROUP), *(f"cast({given.get(m, 0)} as long) as {m}" for m in MEASURES))

    return (changes(seen, "", views="views", product_views="product_views").unionByName(changes(visits, "", users="1"))
            .unionByName(changes(firsts, "first.", new_users="1"))
            .unionByName(changes(firsts.where("before is not null"), "before.", new_users="-1")))


def realtime_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None, bootstrap_servers: str | None = None,
                       topic: str = "web-clicks", max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly views, product views, users and new users by country and segment, from Kafka
    click messages; the other layers are under ``out_dir``.

    A message counts once, however often it is delivered and however late it comes.  Clicks
    keep the profile that their user had when they came; users without one have neither
    country nor segment."""
    base = out_dir or run_folder(spark, "realtime_warehouse")
    frames = kafka_frames(spark, data_dir, bootstrap_servers, topic, max_files_per_trigger)
    users, pages = profiles(spark, data_dir).select("user_name", "country", "segment"), catalog(spark, data_dir).select("url", "category")
    parsed = st.kafka_clicks(frames)
    rejected = parsed.select(*st.MESSAGE, "kafka_ts", "value").schema
    detailed = StructType(parsed.drop("ok", "value").schema.fields)
    for name in ("country", "segment", "category"):
        detailed = detailed.add(name, StringType())

    def write(batch: DataFrame, batch_id: int) -> None:
        written = [read_written(spark, f"{base}/{layer}", schema, but=batch_id).select(*st.MESSAGE)
                   for layer, schema in (("details", detailed), ("quarantine", rejected))]
        new = st.kafka_clicks(st.new_messages(batch, written[0].unionByName(written[1]))).persist()
        try:
            write_once(new.where("not ok").select(rejected.names), f"{base}/quarantine", part=batch_id)
            clicks = join_dimension(join_dimension(new.where("ok"), users, "user_name"), pages, "url")
            write_once(clicks.select(detailed.names), f"{base}/details", part=batch_id)
        finally:
            new.unpersist()
        summarise(read_written(spark, f"{base}/details", detailed, only=batch_id), batch_id)

    def summarise(clicks: DataFrame, batch_id: int) -> None:
        seen = (clicks.groupBy(window_start("ts_ms", HOUR).alias("hour_start_ms"), "country", "segment", "user_name")
                .agg(F.count(F.lit(1)).alias("views"), F.count_if(F.col("category") == "product").alias("product_views")).persist())
        days = _days(seen)
        visits = new_visits(seen, read_current(spark, f"{base}/visits", VISIT, before=batch_id, slots=days))
        firsts = first_visits(seen, read_current(spark, f"{base}/visitors", ["user_name"], before=batch_id))
        changes = summary_changes(seen, visits, firsts).groupBy(*GROUP).agg(*(F.sum(m).alias(m) for m in MEASURES)).persist()
        try:
            held = read_current(spark, f"{base}/summary", GROUP, before=batch_id, slots=_days(changes))
            totals = changes
            if held is not None:
                same = held.join(changes.select("hour_start_ms").distinct(), "hour_start_ms", "left_semi")
                totals = changes.unionByName(same.select(changes.columns)).groupBy(*GROUP).agg(*(F.sum(m).alias(m) for m in MEASURES))
            upsert(spark, totals, f"{base}/summary", GROUP, version=batch_id, slot=F.expr(DAY))
            upsert(spark, visits.select(VISIT), f"{base}/visits", VISIT, version=batch_id, slot=F.expr(DAY))
            upsert(spark, firsts.select("user_name", "first"), f"{base}/visitors", ["user_name"], version=batch_id)
        finally:
            seen.unpersist()
            changes.unpersist()

    run_until_caught_up(frames.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    summary = read_current(spark, f"{base}/summary", GROUP)
    if summary is None:
        return spark.createDataFrame([], "hour_start_ms long, country string, segment string, " + ", ".join(f"{m} long" for m in MEASURES))
    return summary.select(*GROUP, *MEASURES)


REALTIME_WAREHOUSE_SQL = r"""
WITH k AS (SELECT DISTINCT topic, "partition", "offset", string_split(TRY(decode(value)), ',') AS parts FROM kafka_messages),
f AS (SELECT regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
             regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
      FROM k WHERE len(parts) >= 3),
c AS (SELECT user_name, url, CAST(t AS BIGINT) AS ts FROM f WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
h AS (SELECT c.user_name, ts - ((ts % 3600000) + 3600000) % 3600000 AS hour_start_ms, u.country, u.segment, g.category = 'product' AS product,
             min(ts) OVER (PARTITION BY c.user_name) AS first_ts
      FROM c LEFT JOIN user_profiles u ON c.user_name = u.user_name LEFT JOIN page_catalog g ON c.url = g.url)
SELECT hour_start_ms, country, segment, count(*) AS views, count(*) FILTER (WHERE product) AS product_views,
       count(DISTINCT user_name) AS users,
       count(DISTINCT user_name) FILTER (WHERE first_ts >= hour_start_ms AND first_ts < hour_start_ms + 3600000) AS new_users
FROM h GROUP BY hour_start_ms, country, segment
"""
