"""Runnable streaming jobs over the click tables.

Each job reads its table as a stream from ``data_dir`` (new files matching
the table name), runs until it has caught up, and returns its sink read back
as a batch DataFrame.  Pass the same ``out_dir`` again to resume: the
checkpoint under ``out_dir/_checkpoint`` holds source offsets and operator
state, so nothing is repeated or lost across restarts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from eventide.functions.columns import sliding_window_starts, window_start
from eventide.operators.joins import interval_join
from eventide.operators.parsing import parse_lines
from eventide.operators.prefix import Agg, carried_on, running, totals
from eventide.operators.ranking import top_n, top_n_report
from eventide.operators.upsert import GONE, read_current, upsert
from eventide.operators.watermark import accepted_by_window, watermark_on_arrival
from eventide.operators.windows import tumbling_count
from eventide.plans.ingest import DEFAULT_START_MS
from eventide.plans.joins import next_purchases, sequences
from eventide.plans.lateness import DELAY_MS, GRACE_MS
from eventide.plans.rolling import changes, url_counts
from eventide.plans.topn import url_views_sliding
from eventide.plans.transforms import HOT_ROUTES, route_column
from eventide.runtime import read_written, run_folder, ship_package, write_once
from eventide.sources.streams import generated_click_stream, kafka_stream
from eventide.sources.tables import read_stream, read_table
from eventide.streaming import revisions, stateful, transforms as st
from eventide.streaming.runner import run_until_caught_up
from eventide.streaming.timers import RELEASED, WindowBuffer


def _spread(spark: SparkSession) -> Column:
    """Group of a row for the watermark taggers, which keep no state by key: by hash
    of seq, a few groups for each task of a shuffle."""
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64("seq"), F.lit(groups))


def _base(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_folder(spark, job)


def _to_files(df: DataFrame, base: str, name: str = "out", mode: str = "append") -> None:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", f"{base}/{name}").option("checkpointLocation", f"{base}/_checkpoint"))
    run_until_caught_up(writer)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_text_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines delivered exactly once from a watched folder into a file sink."""
    base = _base(spark, "stream_text_lines", out_dir)
    src = read_stream(spark, data_dir, "text_lines", max_files_per_trigger).select("line_id", "value")
    _to_files(src, base, "lines")
    return _read(spark, f"{base}/lines", src.schema)


def kafka_frames(spark: SparkSession, data_dir: str, bootstrap_servers: str | None, topic: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames subscribed from a Kafka topic when brokers are given (offsets
    kept in the query checkpoint, earliest retained offset on first start),
    otherwise Kafka-shaped frames landing as files in ``data_dir``."""
    if bootstrap_servers:
        return kafka_stream(spark, bootstrap_servers, topic, starting_offsets="earliest")
    return read_stream(spark, data_dir, "kafka_messages", max_files_per_trigger)


def stream_kafka_values(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        bootstrap_servers: str | None = None, topic: str = "web-clicks") -> DataFrame:
    """Kafka message values as strings, each message once, however late it comes."""
    base = _base(spark, "stream_kafka_values", out_dir)
    frames = kafka_frames(spark, data_dir, bootstrap_servers, topic)
    schema = st.kafka_values(frames).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        written = read_written(spark, f"{base}/values", schema, but=batch_id)
        write_once(st.kafka_values(st.new_messages(batch, written)), f"{base}/values", part=batch_id)

    run_until_caught_up(frames.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    return read_written(spark, f"{base}/values", schema)


def kafka_click_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       bootstrap_servers: str | None = None, topic: str = "web-clicks") -> DataFrame:
    """Kafka click lines, each message once, parsed into a typed click table with bad
    messages in a quarantine table."""
    base = _base(spark, "kafka_click_ingest", out_dir)
    frames = kafka_frames(spark, data_dir, bootstrap_servers, topic)
    parsed = st.kafka_clicks(frames)
    clicks, rejects = parsed.drop("value").schema, parsed.select(*st.MESSAGE, "kafka_ts", "value").schema

    def write(batch: DataFrame, batch_id: int) -> None:
        written = read_written(spark, f"{base}/clicks", clicks, but=batch_id).select(*st.MESSAGE).unionByName(
            read_written(spark, f"{base}/quarantine", rejects, but=batch_id).select(*st.MESSAGE))
        new = st.kafka_clicks(st.new_messages(batch, written)).persist()
        try:
            write_once(new.filter("ok").drop("value"), f"{base}/clicks", part=batch_id)
            write_once(new.filter("NOT ok").select(rejects.names), f"{base}/quarantine", part=batch_id)
        finally:
            new.unpersist()

    run_until_caught_up(frames.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    bad = read_written(spark, f"{base}/quarantine", rejects).select(
        *st.MESSAGE, "kafka_ts", F.lit(False).alias("ok"), F.lit(None).cast("string").alias("user_name"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("long").alias("ts_ms"))
    return read_written(spark, f"{base}/clicks", clicks).unionByName(bad)


def stream_generate_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batches: int = 3, rows_per_second: int = 1000, seed: int = 42,
                           start_ms: int = DEFAULT_START_MS) -> DataFrame:
    """Synthetic clicks from three producers, ``batches`` micro-batches per
    call; calling again with the same ``out_dir`` continues the numbering."""
    base = _base(spark, "stream_generate_clicks", out_dir)
    stream = generated_click_stream(spark, read_table(spark, data_dir, "user_profiles"),
                                    read_table(spark, data_dir, "page_catalog"), seed, rows_per_second, start_ms=start_ms)
    for _ in range(batches):
        _to_files(stream, base, "clicks")
    return _read(spark, f"{base}/clicks", stream.schema)


def _partial_counts(spark: SparkSession, data_dir: str, base: str, count: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``count`` to each micro-batch of clicks, keep its result once per
    micro-batch, and return all results.  Counts of one window from several
    micro-batches are added up by the caller, so no row comes too late."""
    clicks = read_stream(spark, data_dir, "click_events")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(count(batch), f"{base}/counts", part=batch_id)

    run_until_caught_up(clicks.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    return read_written(spark, f"{base}/counts", count(spark.createDataFrame([], clicks.schema)).schema)


def _to_table(spark: SparkSession, changes: DataFrame, base: str, keys: list[str], slot: str | None = None,
              merge: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None) -> DataFrame:
    """Merge the changes that a stream emits into a table by key, each micro-batch once,
    and return the table.

    ``merge`` makes the rows to write from a micro-batch and the table's slots it touches
    (None at first).  ``slot`` is an expression for the slot of a row."""
    table, slot = f"{base}/table", F.expr(slot) if slot else None

    def write(batch: DataFrame, batch_id: int) -> None:
        if merge is None:
            upsert(spark, batch, table, keys, version=batch_id, slot=slot)
            return
        batch.persist()
        try:
            touched = [r[0] for r in batch.select(slot.cast("long")).distinct().collect()]
            old = read_current(spark, table, keys, before=batch_id, slots=touched)
            upsert(spark, merge(batch, old), table, keys, version=batch_id, slot=slot)
        finally:
            batch.unpersist()

    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(write)
                        .option("checkpointLocation", f"{base}/_checkpoint"))
    result = read_current(spark, table, keys)
    if result is None:
        result = spark.createDataFrame([], changes.schema)
        return merge(result, None) if merge else result
    return result


# Windows are kept in the table by the hour.
WINDOW_HOUR = "window_start_ms div 3600000"


def stream_window_top_n(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 2) -> DataFrame:
    """Top urls per 10 s window sliding every 5 s, each window once.

    The counts of all windows stay in the checkpoint, so a click counts however late it
    comes.  Counts that changed compete with the urls that lead their windows so far;
    as counts only grow, no other url can take a place."""
    counts = url_views_sliding(read_stream(spark, data_dir, "click_events"))
    window = ["window_start_ms", "window_end_ms"]

    def merge(changed: DataFrame, leaders: DataFrame | None) -> DataFrame:
        if leaders is not None:
            same = leaders.join(changed.select("window_start_ms").distinct(), "window_start_ms", "left_semi")
            changed = changed.unionByName(same.select(changed.columns)).groupBy(*window, "url").agg(F.max("views").alias("views"))
        return top_n(changed, ["window_start_ms"], "views", "url", n)

    top = _to_table(spark, counts, _base(spark, "stream_window_top_n", out_dir), ["window_start_ms"], WINDOW_HOUR, merge)
    return top.select(*window, "rank", "url", "views")


def stream_window_top_n_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One text report per sliding window, over all clicks so far."""
    top = stream_window_top_n(spark, data_dir, _base(spark, "stream_window_top_n_report", out_dir))
    return top_n_report(top, "window_end_ms", also_group_by=["window_start_ms"]).select("window_end_ms", "report")


def stream_tumbling_user_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None, size_ms: int = 5_000) -> DataFrame:
    """Per-user page views per 5 s window, each window once.  Counts stay in the checkpoint,
    so a click counts however late it comes."""
    clicks = read_stream(spark, data_dir, "click_events").select("user_name", "ts_ms").dropna()
    counts = tumbling_count(clicks, ["user_name"], "ts_ms", size_ms, "pv")
    return _to_table(spark, counts, _base(spark, "stream_tumbling_user_pv", out_dir), ["window_start_ms", "user_name"], WINDOW_HOUR).select(
        "window_start_ms", "window_end_ms", "user_name", "pv")


def stream_tumbling_uv_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None, size_ms: int = 5_000) -> DataFrame:
    """Page views, exact unique visitors and both ratios per 5 s window, over all
    clicks so far.  Micro-batches keep a count per visitor and window."""
    def count(clicks: DataFrame) -> DataFrame:
        timed = clicks.select("user_name", "ts_ms").where("ts_ms is not null")
        return tumbling_count(timed, ["user_name"], "ts_ms", size_ms, "views")

    counts = _partial_counts(spark, data_dir, _base(spark, "stream_tumbling_uv_pv", out_dir), count)
    totals = counts.groupBy("window_start_ms", "window_end_ms").agg(
        F.sum("views").alias("pv"), F.count_distinct("user_name").alias("uv"))
    return totals.select("*", (F.col("uv") / F.col("pv")).alias("uv_per_pv"),
                         F.when(F.col("uv") > 0, F.col("pv") / F.col("uv")).alias("pv_per_uv"))


def stream_session_user_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None, gap_ms: int = 1_800_000) -> DataFrame:
    """Per-user sessions with a 30 minute gap, each session once.  A user's sessions stay in
    the checkpoint; a late click can lengthen one, or join two and so withdraw them."""
    ship_package(spark)
    active = revisions.activity(read_stream(spark, data_dir, "click_events"), gap_ms)
    changes = revisions.revised(active, ["user_name"], ["first", "last", "clicks"], ["session_start_ms", "session_end_ms", "pv"],
                                revisions.join_sessions(gap_ms))
    return _to_table(spark, changes, _base(spark, "stream_session_user_pv", out_dir), ["user_name", "session_start_ms"]).select(
        "user_name", "session_start_ms", "session_end_ms", "pv")


HOUR_MS = 3_600_000


def _hour(time: str) -> Column:
    return F.floor(F.col(time) / HOUR_MS)


def _hours_of(rows: DataFrame, time: str) -> set[int]:
    return {r[0] for r in rows.select(_hour(time)).distinct().collect()}


def _around(hours: set[int], before_ms: int = 0, after_ms: int = 0) -> list[int]:
    """The hours, and those that begin or end within the given times of them."""
    return sorted({h + n for h in hours for n in range(-math.ceil(before_ms / HOUR_MS), math.ceil(after_ms / HOUR_MS) + 1)})


def _replace_hours(spark: SparkSession, found: DataFrame, table: str, key: str, time: str, hours: list[int], batch_id: int) -> None:
    """Make ``found`` the table's rows of the given hours.  Only what differs is written."""
    keys, found = [key, time], found.where(_hour(time).isin(hours))
    shown = read_current(spark, table, keys, before=batch_id, slots=hours)
    changes = found.withColumn(GONE, F.lit(False))
    if shown is not None:
        shown = shown.select(found.columns)
        changes = found.subtract(shown).withColumn(GONE, F.lit(False)).unionByName(
            shown.join(found.select(keys), keys, "left_anti").withColumn(GONE, F.lit(True)))
    upsert(spark, changes, table, keys, version=batch_id, slot=_hour(time))


def _clicks_and_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both streams as one: ``kind`` 1 for clicks, 0 for purchases."""
    sides = [read_stream(spark, data_dir, table).where("user_name is not null and ts_ms is not null").select(
        F.lit(kind).alias("kind"), "user_name", "ts_ms", F.col(number).alias("id"), "url")
        for kind, (table, number) in enumerate([("purchase_events", "purchase_id"), ("click_events", "seq")])]
    return sides[0].unionByName(sides[1])


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (rows.where("kind = 1").select("user_name", F.col("id").alias("click_seq"), F.col("url").alias("click_url"), F.col("ts_ms").alias("click_ts_ms")),
            rows.where("kind = 0").select("user_name", F.col("id").alias("purchase_id"), F.col("ts_ms").alias("purchase_ts_ms")))


def stream_connect_co_process(spark: SparkSession, data_dir: str, out_dir: str | None = None, timeout_ms: int = 3_600_000,
                              max_disorder: str = "1 minute") -> DataFrame:
    """Each click with the same user's next purchase within the timeout, or reported as timed
    out; each click once.

    Clicks and purchases are kept next to the checkpoint, and the hours that new rows
    can change are matched again.  A click without a purchase is reported when event time,
    less ``max_disorder``, passes its timeout; until then it waits in the table, unseen.
    Rows count however late they come: a purchase that is late, or earlier than the one
    found, corrects the report."""
    base, both = _base(spark, "stream_connect_co_process", out_dir), _clicks_and_purchases(spark, data_dir).drop("url")
    table, keys, over = f"{base}/table", ["click_seq", "click_ts_ms"], F.col("click_ts_ms") + timeout_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{base}/rows", part=batch_id)
        rows = read_written(spark, f"{base}/rows", both.schema)
        new = read_written(spark, f"{base}/rows", both.schema, only=batch_id)
        newest = [r[0] for r in rows.groupBy("kind").agg(F.max("ts_ms")).select("max(ts_ms)").collect()]
        # Event time is that of the slower stream.
        watermark = F.lit(min(newest) - 1000 * st.seconds(max_disorder) if len(newest) == 2 else None).cast("long")
        hours = set(_around(_hours_of(new.where("kind = 0"), "ts_ms"), before_ms=timeout_ms)) | _hours_of(new.where("kind = 1"), "ts_ms")
        shown = read_current(spark, table, keys, before=batch_id)
        if shown is not None:
            hours |= _hours_of(shown.where(F.col("timed_out").isNull() & (over < watermark)), "click_ts_ms")
        clicks, purchases = _sides(rows.withColumn("url", F.lit(None)).where(_hour("ts_ms").isin(_around(hours, after_ms=timeout_ms))))
        found = next_purchases(clicks.where(_hour("click_ts_ms").isin(sorted(hours))), purchases, timeout_ms)
        waits = F.col("timed_out") & ~F.coalesce(over < watermark, F.lit(False))
        _replace_hours(spark, found.withColumn("timed_out", F.when(~waits, F.col("timed_out"))), table, *keys, sorted(hours), batch_id)

    run_until_caught_up(both.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    found = read_current(spark, table, keys)
    columns = "click_seq long, user_name string, click_ts_ms long, purchase_id long, purchase_ts_ms long, timed_out boolean"
    found = spark.createDataFrame([], columns) if found is None else found
    return found.where("timed_out is not null").select(StructType.fromDDL(columns).names)


def stream_pattern_sequence(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            steps: tuple[str, ...] = ("product", "cart", "checkout"), within_ms: int = 600_000) -> DataFrame:
    """Each user's consecutive clicks whose categories follow ``steps`` within ten minutes.

    Clicks are kept next to the checkpoint, whatever order they come in, and the hours that
    new clicks can change are searched again.  A late click can complete a sequence, or come
    between its steps and so withdraw it."""
    base, catalog = _base(spark, "stream_pattern_sequence", out_dir), read_table(spark, data_dir, "page_catalog").select("url", "category")
    src = (read_stream(spark, data_dir, "click_events").where("user_name is not null and ts_ms is not null")
           .join(catalog, "url", "left").select("user_name", "seq", "ts_ms", "category"))
    table, keys = f"{base}/table", ["first_seq", "start_ts_ms"]

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{base}/clicks", part=batch_id)
        starts = _around(_hours_of(read_written(spark, f"{base}/clicks", src.schema, only=batch_id), "ts_ms"), before_ms=within_ms)
        rows = read_written(spark, f"{base}/clicks", src.schema).where(_hour("ts_ms").isin(_around(set(starts), after_ms=within_ms)))
        _replace_hours(spark, sequences(rows, steps, within_ms), table, *keys, starts, batch_id)

    run_until_caught_up(src.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    found = read_current(spark, table, keys)
    if found is None:
        found = sequences(spark.createDataFrame([], src.schema), steps, within_ms)
    return found.select("user_name", "first_seq", "last_seq", "start_ts_ms", "end_ts_ms")


def stream_window_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None, size_ms: int = 60_000,
                            delay_ms: int = DELAY_MS, grace_ms: int = GRACE_MS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Views per url and minute as a changelog, for clicks that come in ``seq`` order.

    A window's result is published (+I, revision 0) when the watermark passes its end.  Each
    click that comes later, but within the grace period, withdraws the result (-U) and
    publishes one that is higher by one (+U).  The counts of open windows are kept next to
    the checkpoint until their grace period ends.  Copies of a click count once."""
    base, window = _base(spark, "stream_window_revisions", out_dir), ["url", "window_start_ms"]
    src = read_stream(spark, data_dir, "click_events", max_files_per_trigger).select("seq", "url", "ts_ms")
    end, schema = F.col("window_start_ms") + size_ms, "url string, window_start_ms long, window_end_ms long, revision long, op string, views long"

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = read_current(spark, f"{base}/seen", ["job"], before=batch_id)
        last_seq, last_ts = seen.select("seq", "ts_ms").first() if seen is not None else (None, None)
        batch.persist()
        try:
            new = batch if last_seq is None else batch.where(F.col("seq") > last_seq)
            top = new.agg(F.max("seq").alias("seq"), F.max("ts_ms").alias("ts_ms")).first()
            if top.seq is None:
                return
            now = max((t for t in (last_ts, top.ts_ms) if t is not None), default=None)
            passed = F.lit(None if now is None else now - delay_ms - 1).cast("long")        # the watermark from here on
            before = F.lit(None if last_ts is None else last_ts - delay_ms - 1).cast("long")
            rows = (watermark_on_arrival(new, "seq", "ts_ms", delay_ms, copies=True).where("url is not null and ts_ms is not null")
                    .withColumns({"watermark_ms": F.greatest("watermark_ms", before), "window_start_ms": window_start("ts_ms", size_ms)}))
            late = F.coalesce(end - 1 <= F.col("watermark_ms"), F.lit(False))
            counts = (rows.where(accepted_by_window("ts_ms", "watermark_ms", size_ms, grace_ms)).groupBy(*window)
                      .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")).withColumn("shown", F.lit(-1).cast("long")))
            held = read_current(spark, f"{base}/windows", window, before=batch_id)
            if held is not None:
                counts = (counts.unionByName(held.select(counts.columns)).groupBy(*window)
                          .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.max("shown").alias("shown")))
            # Without a click in time, the first late one makes the first result.
            first = F.greatest("on_time", F.lit(1))
            public = (F.col("late") > 0) | F.coalesce(end - 1 <= passed, F.lit(False))
            counts = counts.withColumns({"first": first, "latest": F.when(public, F.col("on_time") + F.col("late") - first).otherwise(-1)}).persist()
            changes = (counts.where("latest > shown").withColumn("revision", F.explode(F.sequence(F.col("shown") + 1, "latest")))
                          .withColumn("op", F.explode(F.when(F.col("revision") == 0, F.array(F.lit("+I"))).otherwise(F.array(F.lit("-U"), F.lit("+U"))))))
            write_once(changes.select(*window, end.alias("window_end_ms"), "revision", "op", (
                F.col("first") + F.col("revision") - (F.col("op") == "-U").cast("long")).alias("views")), f"{base}/changes", part=batch_id)
            over = F.coalesce(end + grace_ms - 1 <= passed, F.lit(False))
            upsert(spark, counts.select(*window, "on_time", "late", F.col("latest").alias("shown"), over.alias(GONE)), f"{base}/windows", window, version=batch_id)
            counts.unpersist()
            upsert(spark, spark.createDataFrame([(0, top.seq, now)], "job int, seq long, ts_ms long"), f"{base}/seen", ["job"], version=batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(src.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    return read_written(spark, f"{base}/changes", schema)


DAY = "pane_ms div 86400000"


def stream_changing_rules(spark: SparkSession, data_dir: str, rules_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windows in which a rule's category, or all pages together, had more views than the
    rule allows, each once.

    ``rules_dir`` holds versions of rules as Parquet: ``rule_id``, ``version``, ``category`` (null: all
    pages), ``severity``, ``window_seconds`` (whole minutes, a day at most), ``max_views``, and the
    event time ``from_ms`` to ``until_ms`` (null: open) in which the version is in force.  Each
    micro-batch reads it anew, so versions can be added while the job runs.  The one in
    force when a window starts judges it.

    Counts by minute and category stay in the checkpoint, so late clicks count, and a new
    version may use another window size.  A day has few of them, however many clicks:
    the windows of each day that changed are judged again."""
    base, category = _base(spark, "stream_changing_rules", out_dir), read_table(spark, data_dir, "page_catalog").select("url", "category")
    views = (read_stream(spark, data_dir, "click_events").where("ts_ms is not null").join(category, "url", "left")
             .groupBy(window_start("ts_ms", 60_000).alias("pane_ms"), "category").agg(F.count("*").alias("views")))
    rule = StructType.fromDDL("rule_id bigint, version int, category string, severity string, window_seconds int, max_views bigint, "
                              "from_ms bigint, until_ms bigint")
    alert = ["rule_id", "version", "category", "severity", "window_start_ms", "window_end_ms", "views", "max_views"]

    def judge(panes: DataFrame) -> DataFrame:
        everything = panes.groupBy("pane_ms").agg(F.sum("views").alias("views")).withColumn("category", F.lit(None).cast("string"))
        counts = panes.where("category is not null").unionByName(everything).withColumnRenamed("category", "_of")
        rules, size = spark.read.schema(rule).parquet(rules_dir), F.col("window_seconds").cast("long") * 1000
        judged = counts.join(rules, F.col("_of").eqNullSafe(F.col("category"))).withColumn("window_start_ms", F.col("pane_ms") - F.pmod("pane_ms", size))
        return (judged.where("from_ms <= window_start_ms and (until_ms is null or window_start_ms < until_ms)")
                .withColumn("window_end_ms", F.col("window_start_ms") + size)
                .groupBy(*(c for c in alert if c != "views")).agg(F.sum("views").alias("views")).where("views > max_views").select(alert))

    def write(batch: DataFrame, batch_id: int) -> None:
        keys = ["pane_ms", "category"]
        batch.persist()
        try:
            upsert(spark, batch, f"{base}/panes", keys, version=batch_id, slot=F.expr(DAY))
            days = [r[0] for r in batch.select(F.expr(DAY)).distinct().collect()]
        finally:
            batch.unpersist()
        panes = read_current(spark, f"{base}/panes", keys, before=batch_id + 1, slots=days)
        if panes is not None:
            upsert(spark, judge(panes), f"{base}/alerts", ["rule_id", "window_start_ms"], version=batch_id, slot=F.expr("window_start_ms div 86400000"))

    run_until_caught_up(views.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    alerts = read_current(spark, f"{base}/alerts", ["rule_id", "window_start_ms"])
    return alerts if alerts is not None else judge(spark.createDataFrame([], views.schema))


def _per_user(spark: SparkSession, data_dir: str, table: str, base: str, aggs: list[Agg], result: Callable[[DataFrame], DataFrame],
              null_user: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """``result`` of each row of a stream with its user's running ``aggs``, in ``seq`` order.

    Each micro-batch goes on from the users' totals so far, which are kept next to the
    checkpoint.  Running aggregates split a hot user's rows over tasks.  Every step on a
    micro-batch reads its files again, so its users' totals and numbers of rows, which two
    steps need, are worked out once."""
    src = read_stream(spark, data_dir, table, max_files_per_trigger)
    if not null_user:
        src = src.where("user_name is not null")

    def rows(batch: DataFrame, before: DataFrame | None, sizes: DataFrame | None = None) -> DataFrame:
        return result(carried_on(running(batch, ["user_name"], ["seq"], aggs, sizes=sizes), "user_name", aggs, before))

    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_current(spark, f"{base}/users", ["user_name"], before=batch_id)
        new = totals(batch, ["user_name"], [*aggs, Agg("_n", "count", F.lit(1))]).persist()
        try:
            write_once(rows(batch, before, new.select("user_name", "_n")), f"{base}/rows", part=batch_id)
            upsert(spark, carried_on(new.drop("_n"), "user_name", aggs, before), f"{base}/users", ["user_name"], version=batch_id)
        finally:
            new.unpersist()

    run_until_caught_up(src.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    return read_written(spark, f"{base}/rows", rows(spark.createDataFrame([], src.schema), None).schema)


def stream_rolling_user_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running page views per user, one output per click, exactly once."""
    return _per_user(spark, data_dir, "click_events", _base(spark, "stream_rolling_user_pv", out_dir), [Agg("pv", "count", F.lit(1))],
                     lambda rows: rows.select("seq", "user_name", "pv"), max_files_per_trigger=max_files_per_trigger)


def stream_running_leader(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """After each click, the user with the most page views so far; the newest record wins ties.

    Page views are counted on from the users' totals so far.  A micro-batch's records are
    then put in order in ranges of arrival, and the leader of all earlier ones is carried on."""
    base, record = _base(spark, "stream_running_leader", out_dir), ["pv", "seq", "user_name"]
    src = read_stream(spark, data_dir, "click_events", max_files_per_trigger).where("user_name is not null").select("seq", "user_name")
    views = [Agg("pv", "count", F.lit(1))]
    schema = "seq long, leader struct<pv:bigint,seq:bigint,user_name:string>"

    def write(batch: DataFrame, batch_id: int) -> None:
        users = read_current(spark, f"{base}/users", ["user_name"], before=batch_id)
        counted = carried_on(running(batch, ["user_name"], ["seq"], views), "user_name", views, users)
        best = running(counted, [], ["seq", "pv"], [Agg("leader", "max", F.struct(*record))], bucket_on="seq")
        before = read_current(spark, f"{base}/leader", ["job"], before=batch_id)
        if before is not None:
            held = before.first()
            best = best.withColumn("leader", F.greatest("leader", F.struct(*(F.lit(held[c]).cast(counted.schema[c].dataType).alias(c) for c in record))))
        write_once(best.select("seq", "leader"), f"{base}/rows", part=batch_id)
        last = read_written(spark, f"{base}/rows", schema, only=batch_id).agg(F.max("leader").alias("leader")).where("leader is not null")
        upsert(spark, last.select(F.lit(0).alias("job"), "leader.*"), f"{base}/leader", ["job"], version=batch_id)
        upsert(spark, carried_on(totals(batch, ["user_name"], views), "user_name", views, users), f"{base}/users", ["user_name"], version=batch_id)

    run_until_caught_up(src.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    return read_written(spark, f"{base}/rows", schema).select(
        "seq", F.col("leader.user_name").alias("leader_user"), F.col("leader.pv").alias("leader_pv"))


def stream_rolling_cart_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running quantity total per user, one output per cart update."""
    return _per_user(spark, data_dir, "cart_updates", _base(spark, "stream_rolling_cart_totals", out_dir),
                     [Agg("running_sum", "sum", F.col("quantity").cast("long"))],
                     lambda rows: rows.select("seq", "user_name", "quantity", "item_ref", "running_sum"), max_files_per_trigger=max_files_per_trigger)


def stream_changelog_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-user url-count changelog with retractions; null users are one key."""
    return _per_user(spark, data_dir, "click_events", _base(spark, "stream_changelog_count", out_dir), url_counts(), changes,
                     null_user=True, max_files_per_trigger=max_files_per_trigger)


def stream_previous_click(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each click with the user's previous url and the gap to it; the last click per user is
    kept between micro-batches."""
    def result(rows: DataFrame) -> DataFrame:
        return rows.select("seq", "user_name", "url", "ts_ms", F.col("_prev.url").alias("prev_url"), F.col("_prev.ts_ms").alias("prev_ts_ms"),
                           (F.col("ts_ms") - F.col("_prev.ts_ms")).alias("gap_ms"))

    return _per_user(spark, data_dir, "click_events", _base(spark, "stream_previous_click", out_dir),
                     [Agg("_prev", "max", F.struct("seq", "url", "ts_ms"), inclusive=False)], result, max_files_per_trigger=max_files_per_trigger)


def stream_count_window(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every ``size`` consecutive clicks of a user as one group on the live stream.  Each user's
    number of full groups and the clicks of the unfinished one are kept next to the checkpoint."""
    base = _base(spark, "stream_count_window", out_dir)
    src = read_stream(spark, data_dir, "click_events", max_files_per_trigger).where("user_name is not null").select("user_name", "seq", "url")
    number, full = [Agg("_rn", "count", F.lit(1))], F.col("_rows") == size
    schema = "user_name string, window_no long, first_seq long, last_seq long, distinct_urls long"

    def write(batch: DataFrame, batch_id: int) -> None:
        users, before = read_current(spark, f"{base}/users", ["user_name"], before=batch_id), None
        if users is not None:
            before = users.select("user_name", (F.col("groups") * size).alias("_rn"))
            batch = batch.unionByName(users.select("user_name", F.inline("waiting")))
        numbered = carried_on(running(batch, ["user_name"], ["seq"], number), "user_name", number, before)
        groups = numbered.groupBy("user_name", F.expr(f"(_rn - 1) div {size} + 1").alias("window_no")).agg(
            F.count("*").alias("_rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
            F.size(F.collect_set("url")).cast("long").alias("distinct_urls"), F.collect_list(F.struct("seq", "url")).alias("clicks"))
        write_once(groups.where(full).select("user_name", "window_no", "first_seq", "last_seq", "distinct_urls"), f"{base}/rows", part=batch_id)
        upsert(spark, groups.groupBy("user_name").agg(
            F.max(F.when(full, F.col("window_no")).otherwise(F.col("window_no") - 1)).alias("groups"),
            F.flatten(F.collect_list(F.when(~full, F.col("clicks")))).alias("waiting")), f"{base}/users", ["user_name"], version=batch_id)

    run_until_caught_up(src.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    return read_written(spark, f"{base}/rows", schema)


def stream_global_window(spark: SparkSession, data_dir: str, out_dir: str | None = None, every: int = 5,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's running totals every ``every`` clicks on the live stream."""
    def result(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("rows_so_far") % every == 0).select("user_name", "rows_so_far", F.col("seq").alias("last_seq"), "max_ts_ms")

    return _per_user(spark, data_dir, "click_events", _base(spark, "stream_global_window", out_dir),
                     [Agg("rows_so_far", "count", F.lit(1)), Agg("max_ts_ms", "max", F.col("ts_ms"))], result, max_files_per_trigger=max_files_per_trigger)


def stream_interval_join(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         within: str = "1 hour", max_disorder: str | None = None) -> DataFrame:
    """Purchases paired with the same user's clicks from the hour before, read as two
    streams.

    All rows are kept next to the checkpoint, so no pair is lost: new rows are joined with
    each other and with the earlier ones of the hours around them.  Where rows are never
    later than ``max_disorder``, giving it joins the streams in bounded state instead."""
    base = _base(spark, "stream_interval_join", out_dir)
    if max_disorder:
        out = st.interval_join(read_stream(spark, data_dir, "click_events"),
                               read_stream(spark, data_dir, "purchase_events"), within, max_disorder)
        _to_files(out, base, "pairs")
        return _read(spark, f"{base}/pairs", out.schema)
    both, within_ms = _clicks_and_purchases(spark, data_dir), 1000 * st.seconds(within)

    def pairs(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
        return interval_join(clicks, purchases, "user_name", "click_ts_ms", "purchase_ts_ms", 0, within_ms).select(
            "user_name", "click_seq", "click_url", "click_ts_ms", "purchase_id", "purchase_ts_ms")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{base}/rows", part=batch_id)
        rows = read_written(spark, f"{base}/rows", both.schema, only=batch_id)
        clicks, purchases = _sides(rows)
        found = pairs(clicks, purchases)
        if batch_id:
            near = _around(_hours_of(rows, "ts_ms"), within_ms, within_ms)
            old_clicks, old_purchases = _sides(read_written(spark, f"{base}/rows", both.schema, but=batch_id).where(_hour("ts_ms").isin(near)))
            found = found.unionByName(pairs(clicks, old_purchases)).unionByName(pairs(old_clicks, purchases))
        write_once(found, f"{base}/pairs", part=batch_id)

    run_until_caught_up(both.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    return read_written(spark, f"{base}/pairs", pairs(*_sides(spark.createDataFrame([], both.schema))).schema)


def stream_split_side_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each micro-batch to three sinks in one pass over it."""
    base = _base(spark, "stream_split_side_outputs", out_dir)
    src = read_stream(spark, data_dir, "click_events").withColumn("route", route_column())
    routes = [r for _, r in HOT_ROUTES] + ["main"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for r in routes:
                write_once(batch.filter(F.col("route") == r).drop("route"), f"{base}/{r}", part=batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(src.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    schema = read_stream(spark, data_dir, "click_events").schema
    parts = [read_written(spark, f"{base}/{r}", schema).select("seq", "user_name", "url", "ts_ms", F.lit(r).alias("route"))
             for r in routes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_table_view(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      view: str = "click_stream") -> DataFrame:
    """The click stream as a named SQL view; the insert-only query result is
    written back out as an append stream."""
    base = _base(spark, "stream_table_view", out_dir)
    read_stream(spark, data_dir, "click_events").createOrReplaceTempView(view)
    out = spark.sql(f"SELECT user_name, url, ts_ms FROM {view}")
    _to_files(out, base, "rows")
    return _read(spark, f"{base}/rows", out.schema)


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts kept in checkpointed state; each micro-batch's updated
    counts are merged into a table by word (replays rewrite the same version)."""
    base = _base(spark, "stream_word_count", out_dir)
    counts = st.word_counts(read_stream(spark, data_dir, "text_lines"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, batch, f"{base}/counts", ["word"], version=batch_id)

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge)
                        .option("checkpointLocation", f"{base}/_checkpoint"))
    cur = read_current(spark, f"{base}/counts", ["word"])
    return cur if cur is not None else spark.createDataFrame([], "word string, n bigint")


def user_pv_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user page views maintained by merging each micro-batch into a
    table keyed by user.  Replayed messages are dropped by seq first."""
    base = _base(spark, "user_pv_upsert", out_dir)
    src = (read_stream(spark, data_dir, "click_events").filter(F.col("user_name").isNotNull())
           .dropDuplicates(["seq"]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("user_name").agg(F.count(F.lit(1)).alias("b_pv"), F.max("seq").alias("b_seq"),
                                               F.max("ts_ms").alias("b_ts"))
        table = f"{base}/users"
        cur = read_current(spark, table, ["user_name"], before=batch_id)
        if cur is None:
            merged = delta.select("user_name", F.col("b_pv").alias("pv"), F.col("b_seq").alias("last_seq"),
                                  F.col("b_ts").alias("last_ts_ms"))
        else:
            j = delta.join(cur, "user_name", "left")
            merged = j.select("user_name", (F.coalesce("pv", F.lit(0)) + F.col("b_pv")).alias("pv"),
                              F.greatest("last_seq", "b_seq").alias("last_seq"),
                              F.greatest("last_ts_ms", "b_ts").alias("last_ts_ms"))
        upsert(spark, merged, table, ["user_name"], version=batch_id)

    run_until_caught_up(src.writeStream.foreachBatch(merge).option("checkpointLocation", f"{base}/_checkpoint"))
    cur = read_current(spark, f"{base}/users", ["user_name"])
    return cur if cur is not None else spark.createDataFrame(
        [], "user_name string, pv bigint, last_seq bigint, last_ts_ms bigint")


def stream_union_watermark(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           delays: dict[str, str] | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the two click line inputs, each with its own allowed disorder,
    and tag every parsed row with the combined watermark (the minimum of the
    inputs' watermarks) in force when its micro-batch ran."""
    ship_package(spark)
    delays = delays or {"alpha": "2 seconds", "beta": "5 seconds"}
    base = _base(spark, "stream_union_watermark", out_dir)
    parsed = parse_lines(read_stream(spark, data_dir, "click_lines", max_files_per_trigger)).filter("ok").withColumn(
        "ts", F.timestamp_millis("ts_ms"))
    branches = [parsed.filter(F.col("input_name") == name).withWatermark("ts", d) for name, d in delays.items()]
    merged = branches[0]
    for b in branches[1:]:
        merged = merged.unionByName(b)
    spread = _spread(spark)
    out = merged.withColumn("_k", spread).groupBy("_k").applyInPandasWithState(
        stateful.tag_watermark, stateful.WATERMARK_TAG_OUT, "unused long", "append",
        GroupStateTimeout.NoTimeout)
    _to_files(out, base, "rows")
    return _read(spark, f"{base}/rows", stateful.WATERMARK_TAG_OUT)


def stream_late_side_output(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            size_ms: int = 60_000, grace_ms: int = 60_000, delay: str = "2 seconds",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Divert clicks whose 1-minute window (plus grace) had closed under the
    current watermark to a side table; on-time clicks go to the main table.
    Returns the side table."""
    ship_package(spark)
    base = _base(spark, "stream_late_side_output", out_dir)
    src = (read_stream(spark, data_dir, "click_events", max_files_per_trigger)
           .filter(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
           .withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", delay))
    spread = _spread(spark)
    tagged = src.withColumn("_k", spread).groupBy("_k").applyInPandasWithState(
        stateful.make_late_tagger(size_ms, grace_ms), stateful.LATE_TAG_OUT, "unused long", "append",
        GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_once(batch.filter(F.col("late") == "late").drop("late"), f"{base}/late", part=batch_id)
            write_once(batch.filter(F.col("late") == "on_time").drop("late"), f"{base}/on_time", part=batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(tagged.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint"))
    schema = StructType([f for f in stateful.LATE_TAG_OUT.fields if f.name != "late"])
    return read_written(spark, f"{base}/late", schema)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ranked_window_buffer(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         size_ms: int = 10_000, slide_ms: int = 5_000,
                         max_disorder: str = "1 minute", bucket_ms: int = 600_000) -> DataFrame:
    """Every url's views per sliding window, ranked, released once event time, less
    ``max_disorder``, passes the window end; the window's buffer is then cleared.

    A click for a window that was released before starts a new buffer.  It is released at
    once, and its counts are added to those of the window in the table, so no click is
    lost however late it comes.

    State keys are ``bucket_ms``-wide groups of window ends, so one Python call handles many
    windows; on a large stream set ``bucket_ms`` to the slide, which spreads the open
    windows over more tasks.  Timers and list state need the RocksDB state store, which
    this job selects while it runs.
    """
    ship_package(spark)
    # The processor runs in a Python process the state runner starts itself,
    # which does not see shipped zips; send the class by value instead.
    from pyspark import cloudpickle
    from eventide.streaming import timers

    cloudpickle.register_pickle_by_value(timers)
    rows = read_stream(spark, data_dir, "click_events").select("url", "ts_ms").dropna()
    rows = rows.withColumn("time", F.timestamp_millis("ts_ms")).withWatermark("time", max_disorder)
    ends = rows.select("url", F.explode(sliding_window_starts("ts_ms", size_ms, slide_ms)).alias("start"))
    counts = revisions.add_up(ends.select((F.col("start") + size_ms).alias("window_end_ms"), "url"), ["window_end_ms", "url"], {"views": ("window_end_ms", "count")})
    counts = revisions.mark_timed(counts).withColumn("_bucket", F.col("window_end_ms") - F.pmod(F.col("window_end_ms"), F.lit(bucket_ms)))
    released = counts.groupBy("_bucket").transformWithStateInPandas(WindowBuffer(), RELEASED, "update", "EventTime")

    def merge(new: DataFrame, old: DataFrame | None) -> DataFrame:
        if old is not None:
            same = old.join(new.select("window_end_ms").distinct(), "window_end_ms", "left_semi")
            new = new.unionByName(same.select(new.columns)).groupBy("window_end_ms", "url").agg(F.sum("views").alias("views"))
        return top_n(new, ["window_end_ms"], "views", "url", None)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        table = _to_table(spark, released, _base(spark, "ranked_window_buffer", out_dir), ["window_end_ms"], "window_end_ms div 3600000", merge)
    finally:
        spark.conf.set(STATE_STORE, before)
    return table.select("window_end_ms", "url", "views", "rank")


STREAM_TEXT_LINES_SQL = "SELECT line_id, value FROM text_lines"

USER_PV_UPSERT_SQL = """
SELECT user_name, count(DISTINCT seq) AS pv, max(seq) AS last_seq, max(ts_ms) AS last_ts_ms
FROM click_events WHERE user_name IS NOT NULL GROUP BY user_name
"""
