"""Streaming jobs equal their batch definitions, also across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.plans import ingest, rolling, sql, text, topn, transforms, windowed
from eventide.runtime import read_written, write_once
from eventide.sources.tables import read_stream
from eventide.streaming import jobs, revisions
from tests.conftest import as_multiset, assert_same_rows, duckdb_rows


def _split_by_seq(spark, src_dir, table, parts):
    """Copy a table into ``parts`` files cut at quantiles of its arrival
    order; returns the files, which the test releases one by one."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    order = {"text_lines": "line_id", "kafka_messages": "_order"}.get(table, "seq")
    if table == "kafka_messages":
        # Partition by partition, so later runs bring messages with older broker times.
        df = df.withColumn("_order", F.col("partition") * 1e9 + F.col("offset"))
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    staged = tempfile.mkdtemp(prefix="eventide-parts-")
    edges = [None] + bounds + [None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        path = os.path.join(staged, f"part{i}")
        df.filter(cond).drop("_order").coalesce(1).write.parquet(path)
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        files.append(os.path.join(path, name))
    return files


def _release(files, upto, live_dir, table):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(live_dir, table + ".parquet", f"part{i}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if not os.path.exists(target):
            os.link(f, target)


def _restart_run(spark, sf001, table, job, parts=3):
    files = _split_by_seq(spark, sf001, table, parts)
    live = tempfile.mkdtemp(prefix="eventide-live-")
    out = tempfile.mkdtemp(prefix="eventide-out-")
    _release(files, 1, live, table)
    job(spark, live, out_dir=out)
    _release(files, parts, live, table)
    return job(spark, live, out_dir=out)


def test_stream_text_lines(spark, sf001):
    df = jobs.stream_text_lines(spark, sf001)
    assert_same_rows(df, "SELECT line_id, value FROM text_lines", sf001)


def test_stream_text_lines_restart(spark, sf001):
    df = _restart_run(spark, sf001, "text_lines", jobs.stream_text_lines)
    assert_same_rows(df, "SELECT line_id, value FROM text_lines", sf001)


@pytest.mark.parametrize("name,statement", [
    ("stream_rolling_user_pv", rolling.ROLLING_USER_PV_SQL),
    ("stream_changelog_count", rolling.CHANGELOG_COUNT_SQL),
    ("stream_split_side_outputs", transforms.SPLIT_SIDE_OUTPUTS_SQL),
    ("stream_table_view", sql.SQL_SELECT_SQL),
    ("stream_count_window", rolling.COUNT_WINDOW_SQL),
    ("stream_global_window", rolling.GLOBAL_WINDOW_SQL),
    ("stream_window_top_n", topn.WINDOW_TOP_N_SQL),
    ("stream_tumbling_user_pv", windowed.TUMBLING_USER_PV_SQL),
    ("stream_session_user_pv", windowed.SESSION_USER_PV_SQL),
    ("stream_running_leader", rolling.RUNNING_LEADER_SQL),
])
def test_click_streams_equal_batch_across_restart(spark, sf001, name, statement):
    df = _restart_run(spark, sf001, "click_events", getattr(jobs, name))
    assert_same_rows(df, statement, sf001)


def test_stream_rolling_cart_totals_restart(spark, sf001):
    df = _restart_run(spark, sf001, "cart_updates", jobs.stream_rolling_cart_totals)
    assert_same_rows(df, rolling.ROLLING_SUM_SQL, sf001)


def test_stream_word_count_restart(spark, sf001):
    df = _restart_run(spark, sf001, "text_lines", jobs.stream_word_count)
    assert_same_rows(df, text.WORD_COUNT_SQL, sf001)


USER_PV_SQL = """
SELECT user_name, count(DISTINCT seq) AS pv, max(seq) AS last_seq, max(ts_ms) AS last_ts_ms
FROM click_events WHERE user_name IS NOT NULL GROUP BY user_name
"""


def test_user_pv_upsert_restart(spark, sf001):
    df = _restart_run(spark, sf001, "click_events", jobs.user_pv_upsert)
    assert_same_rows(df, USER_PV_SQL, sf001)


def _kafka_expected(data_dir, strict):
    _, rows = duckdb_rows("SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", value FROM kafka_messages",
                          data_dir)
    out = []
    for topic, part, off, ts, value in rows:
        if not strict:
            out.append((topic, part, off, None if value is None else bytes(value).decode("utf-8", "replace")))
            continue
        text_ = None
        if value is not None:
            try:
                text_ = bytes(value).decode("utf-8")
            except UnicodeDecodeError:
                text_ = None
        parsed = None
        if text_ is not None:
            f = text_.split(",")
            if len(f) >= 3:
                strip = lambda s: s.strip("".join(chr(c) for c in range(0x21)))
                t = strip(f[2])
                body = t[1:] if t[:1] in "+-" else t
                if body.isascii() and body.isdigit() and -2**63 <= int(t) < 2**63:
                    parsed = (strip(f[0]), strip(f[1]), int(t))
        out.append((topic, part, off, parsed is not None) + (parsed or (None, None, None)))
    return as_multiset(out)


def test_stream_kafka_values(spark, sf001):
    df = jobs.stream_kafka_values(spark, sf001)
    got = as_multiset(df.select("topic", "partition", "offset", "value_str").collect())
    assert got == _kafka_expected(sf001, strict=False)


def test_kafka_click_ingest(spark, sf001):
    df = jobs.kafka_click_ingest(spark, sf001)
    got = as_multiset(df.select("topic", "partition", "offset", "ok", "user_name", "url", "ts_ms").collect())
    assert got == _kafka_expected(sf001, strict=True)


def test_stream_generate_clicks_continues_after_restart(spark, sf001):
    out = tempfile.mkdtemp(prefix="eventide-gen-")
    first = jobs.stream_generate_clicks(spark, sf001, out_dir=out, batches=1, rows_per_second=200)
    assert first.count() == 200
    both = jobs.stream_generate_clicks(spark, sf001, out_dir=out, batches=1, rows_per_second=200)
    later = jobs.stream_generate_clicks(spark, sf001, batches=1, rows_per_second=5, start_ms=7000).collect()
    assert sorted(r["ts_ms"] for r in later) == [7000, 8000, 9000, 10000, 11000]
    rows = both.collect()
    seqs = sorted(r["seq"] for r in rows)
    assert seqs == list(range(1, 401))
    users = {r[0] for r in duckdb_rows("SELECT user_name FROM user_profiles", sf001)[1]}
    urls = {r[0] for r in duckdb_rows("SELECT url FROM page_catalog", sf001)[1]}
    for r in rows:
        assert r["producer_id"] in (0, 1, 2)
        assert r["user_name"] in users and r["url"] in urls
        assert r["ts_ms"] == ingest.DEFAULT_START_MS + (r["seq"] - 1) * 1000


def test_stream_union_watermark_is_minimum_of_inputs(spark, sf001):
    df = jobs.stream_union_watermark(spark, sf001)
    parsed = ingest.parse_click_lines(spark, sf001).filter("ok")
    assert df.count() == parsed.count()
    # A single micro-batch runs under the initial watermark.
    assert df.filter(F.col("watermark_ms").isNotNull()).count() == 0


CLICK = "seq long, user_name string, url string, ts_ms long"


def _arrive(spark, live, table, rows, schema=CLICK):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{live}/{table}.parquet")


def test_ranked_window_buffer_releases_windows_and_keeps_late_clicks(spark):
    """Made-up clicks in three files: windows close as event time advances; a click five hours
    late is added to a window that was released before."""
    live = tempfile.mkdtemp(prefix="eventide-timer-")
    out = tempfile.mkdtemp(prefix="eventide-timer-out-")

    def run(rows):
        _arrive(spark, live, "click_events", rows)
        got = jobs.ranked_window_buffer(spark, live, out_dir=out, max_disorder="0 seconds")
        return sorted((r["window_end_ms"], r["rank"], r["url"], r["views"]) for r in got.collect())

    first = run([(1, "u", "/a", 1000), (2, "u", "/b", 2000), (3, "v", "/a", 6000), (4, "v", None, 6500),
                 (5, "w", "/c", 7000), (6, "w", "/a", 12000)])
    assert first == [(5000, 1, "/a", 1), (5000, 2, "/b", 1), (10000, 1, "/a", 2), (10000, 2, "/b", 1), (10000, 3, "/c", 1)]
    closed = first + [(15000, 1, "/a", 2), (15000, 2, "/c", 1), (20000, 1, "/a", 1)]
    assert run([(7, "x", "/z", 5 * 3_600_000)]) == closed
    late = run([(8, "x", "/c", 7500), (9, "x", "/c", 7600)])
    assert late == closed[:2] + [(10000, 1, "/c", 3), (10000, 2, "/a", 2), (10000, 3, "/b", 1), (15000, 1, "/c", 3), (15000, 2, "/a", 2), closed[-1]]


def test_late_click_joins_two_sessions(spark):
    """Made-up clicks: two sessions are reported, then one click between them arrives."""
    live, out = tempfile.mkdtemp(prefix="eventide-join-"), tempfile.mkdtemp(prefix="eventide-join-out-")
    minute = 60_000
    found = []
    for rows in ([(1, "u", "/a", 0), (2, "u", "/b", 50 * minute), (3, "v", "/b", 5)], [(4, "u", None, 25 * minute)], [(5, "u", "/a", -40 * minute)]):
        _arrive(spark, live, "click_events", rows)
        got = jobs.stream_session_user_pv(spark, live, out_dir=out).where("user_name = 'u'")
        found.append(sorted((r.session_start_ms // minute, r.session_end_ms // minute, r.pv) for r in got.collect()))
    assert found == [[(0, 30, 1), (50, 80, 1)], [(0, 80, 3)], [(-40, -10, 1), (0, 80, 3)]]


def test_sessions_shuffle_only_what_they_need(spark):
    """Made-up clicks: copies count, an empty name is a user, and rows without a user or a
    time are left out."""
    live, out = tempfile.mkdtemp(prefix="eventide-odd-"), tempfile.mkdtemp(prefix="eventide-odd-out-")
    for rows in ([(1, "", "/a", 5), (1, "", "/a", 5), (2, None, "/a", 5), (3, "u", "/a", None), (4, "u", None, -7)],
                 [(5, "", "/a", 6), (6, None, None, None)], [(7, None, "/a", 8)]):
        _arrive(spark, live, "click_events", rows)
        got = jobs.stream_session_user_pv(spark, live, out_dir=out, gap_ms=10)
    assert sorted(map(tuple, got.collect())) == [("", 5, 16, 3), ("u", -7, 3, 1)]
    clicks = read_stream(spark, live, "click_events")
    assert revisions.activity(clicks, 10).columns == ["user_name", "first", "last", "clicks"]


def test_waiting_clicks_time_out_and_are_corrected(spark):
    """Made-up clicks and purchases: a timeout is reported after a restart, then a late
    purchase takes its place, and an even earlier one takes that one's."""
    live, out = tempfile.mkdtemp(prefix="eventide-wait-"), tempfile.mkdtemp(prefix="eventide-wait-out-")
    hour, day = 3_600_000, 86_400_000
    buy = "purchase_id long, seq long, user_name string, url string, ts_ms long, amount_cents long, currency string"

    def run(clicks, purchases):
        _arrive(spark, live, "click_events", [(n, user, "/a", at) for n, user, at in clicks])
        _arrive(spark, live, "purchase_events", [(n, n, user, "/a", at, 1, "EUR") for n, user, at in purchases], buy)
        got = jobs.stream_connect_co_process(spark, live, out_dir=out, max_disorder="0 seconds")
        return sorted((r.click_seq, r.purchase_id, r.timed_out) for r in got.collect())

    assert run([(1, "u", 6 * hour - 5), (2, "v", 0), (1, "u", 6 * hour - 5)], [(7, "v", hour), (8, "w", 5)]) == [(2, 7, False)]
    assert run([(3, "x", day)], [(9, "x", day - 1)]) == [(1, None, True), (2, 7, False)]
    assert run([(4, "x", day)], [(10, "u", 7 * hour - 5)]) == [(1, 10, False), (2, 7, False)]
    assert run([(4, "x", day)], [(12, "u", 6 * hour), (11, "u", 6 * hour), (13, "u", 0)]) == [(1, 11, False), (2, 7, False)]


def test_revisions_equal_the_batch_across_restarts(spark, sf001, odd):
    """Clicks in four micro-batches over two runs, and a made-up last one that closes all windows."""
    from eventide.plans import lateness

    for folder in (sf001, odd):
        files = _split_by_seq(spark, folder, "click_events", 3)
        live, out = tempfile.mkdtemp(prefix="eventide-revise-"), tempfile.mkdtemp(prefix="eventide-revise-out-")
        for n in (1, 2, 3):
            _release(files, n, live, "click_events")
            jobs.stream_window_revisions(spark, live, out_dir=out)
        _arrive(spark, live, "click_events", [(2**62, None, None, 2**52)])
        assert_same_rows(jobs.stream_window_revisions(spark, live, out_dir=out), lateness.WINDOW_REVISIONS_SQL, folder)


def test_rules_change_while_the_job_runs(spark):
    """Made-up clicks and rules: the second version arrives between two micro-batches and
    judges windows from its start on, with another window size."""
    live, out = tempfile.mkdtemp(prefix="eventide-rules-"), tempfile.mkdtemp(prefix="eventide-rules-out-")
    spark.createDataFrame([("/a", "product", "A")], "url string, category string, title string").write.parquet(f"{live}/page_catalog.parquet")
    rule = "rule_id long, version int, category string, severity string, window_seconds int, max_views long, from_ms long, until_ms long"
    minute, found = 60_000, []
    versions = [[(1, 1, "product", "low", 60, 1, 0, 10 * minute), (2, 1, None, "low", 60, 2, 0, None)],
                [(1, 2, "product", "high", 300, 2, 10 * minute, None)]]
    clicks = [[(1, "u", "/a", 5), (2, "u", "/a", 6), (3, "u", "/x", 7)],
              [(4, "u", "/a", 8), (5, "u", "/a", 11 * minute), (6, "u", "/a", 12 * minute), (7, "u", "/a", 14 * minute)]]
    for rules, rows in zip(versions, clicks, strict=True):
        spark.createDataFrame(rules, rule).write.mode("append").parquet(f"{out}/rules")
        _arrive(spark, live, "click_events", rows)
        got = jobs.stream_changing_rules(spark, live, f"{out}/rules", out_dir=out)
        found.append(sorted((r.rule_id, r.version, r.window_start_ms // minute, r.window_end_ms // minute, r.views) for r in got.collect()))
    assert found == [[(1, 1, 0, 1, 2), (2, 1, 0, 1, 3)], [(1, 1, 0, 1, 3), (1, 2, 10, 15, 3), (2, 1, 0, 1, 4)]]


def test_stream_previous_click_restart(spark, sf001):
    df = _restart_run(spark, sf001, "click_events", jobs.stream_previous_click)
    assert_same_rows(df, rolling.KEYED_STATE_PREVIOUS_SQL, sf001)


def test_vectorized_url_path_equals_sql_function(spark, odd):
    from eventide.sources.tables import clicks
    sql.register_url_path(spark)
    sql.register_url_path_vectorized(spark)
    clicks(spark, odd).createOrReplaceTempView("odd_clicks")
    diff = spark.sql("SELECT url FROM odd_clicks WHERE NOT (url_path(url) <=> url_path_vec(url))")
    assert diff.count() == 0


def _replay_with_marker(spark, sf001):
    """A copy of the click table plus one made-up far-future click that moves
    event time past every real window."""
    live = tempfile.mkdtemp(prefix="eventide-replay-")
    src = spark.read.parquet(f"{sf001}/click_events.parquet")
    src.write.parquet(f"{live}/click_events.parquet")
    last = src.agg(F.max("ts_ms")).first()[0]
    spark.createDataFrame([(-1, "\u0000marker", "\u0000marker", last + 40 * 86_400_000)],
                          "seq long, user_name string, url string, ts_ms long") \
        .write.mode("append").parquet(f"{live}/click_events.parquet")
    return live, last


def _run(spark, df, mode="append"):
    from eventide.streaming.runner import run_until_caught_up
    out = tempfile.mkdtemp(prefix="eventide-run-")
    run_until_caught_up(df.writeStream.format("parquet").outputMode(mode)
                        .option("path", out + "/o").option("checkpointLocation", out + "/c"))
    return spark.read.parquet(out + "/o")


def test_kafka_jobs_resume_without_loss_or_repeats(spark, sf001):
    values = _restart_run(spark, sf001, "kafka_messages", jobs.stream_kafka_values)
    got = as_multiset(values.select("topic", "partition", "offset", "value_str").collect())
    assert got == _kafka_expected(sf001, strict=False)
    ingested = _restart_run(spark, sf001, "kafka_messages", jobs.kafka_click_ingest)
    got = as_multiset(ingested.select("topic", "partition", "offset", "ok", "user_name", "url", "ts_ms").collect())
    assert got == _kafka_expected(sf001, strict=True)


def test_curated_clicks_rerun_gives_the_same_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="eventide-curated-")
    first = as_multiset(ingest.scan_click_events(spark, sf001, out_dir=out).collect())
    again = ingest.scan_click_events(spark, sf001, out_dir=out)
    assert as_multiset(again.collect()) == first
    assert again.groupBy("seq").count().filter("count > 1").count() == 0
    rejects = read_written(spark, out + "/rejects", again.drop("ts").schema).select("seq").distinct().count()
    total = spark.read.parquet(f"{sf001}/click_events.parquet").select("seq").distinct().count()
    assert again.count() + rejects == total


def test_rolling_stream_in_one_file_per_micro_batch(spark, sf001):
    """Several micro-batches in one run: per-user state carries between them."""
    files = _split_by_seq(spark, sf001, "click_events", 4)
    live = tempfile.mkdtemp(prefix="eventide-live-")
    _release(files, 4, live, "click_events")
    df = jobs.stream_rolling_user_pv(spark, live, max_files_per_trigger=1)
    assert_same_rows(df, rolling.ROLLING_USER_PV_SQL, sf001)


def test_text_folder_stream_reads_new_files_once(spark):
    """Two made-up text files arrive one after the other; each line is read
    once, blank lines and spacing kept."""
    from eventide.sources.streams import text_folder_stream
    from eventide.streaming.runner import run_until_caught_up

    folder = tempfile.mkdtemp(prefix="eventide-text-")
    out = tempfile.mkdtemp(prefix="eventide-text-out-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("green apples\n\n  two pears \n")
    q = (text_folder_stream(spark, folder).writeStream.format("parquet")
         .option("path", out + "/lines").option("checkpointLocation", out + "/ck"))
    run_until_caught_up(q)
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("no plums\n")
    run_until_caught_up(q)
    lines = sorted(r["value"] for r in spark.read.parquet(out + "/lines").collect())
    assert lines == ["", "  two pears ", "green apples", "no plums"]


def test_union_watermark_is_the_slower_input(spark):
    """Made-up line batches: alpha (2 s disorder) then beta (5 s).  Each
    micro-batch runs under the minimum of the two inputs' watermarks after
    the previous batch."""
    live = tempfile.mkdtemp(prefix="eventide-union-")
    schema = "seq long, input_name string, value string"
    batches = [[(1, "alpha", "u,/x,10000"), (2, "beta", "u,/x,10000")],
               [(3, "alpha", "u,/x,20000"), (4, "beta", "u,/x,30000")],
               [(5, "alpha", "u,/x,40000")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{live}/stage{i}")
        part = [f for f in os.listdir(f"{live}/stage{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{live}/click_lines.parquet", exist_ok=True)
        os.link(f"{live}/stage{i}/{part}", f"{live}/click_lines.parquet/b{i}.parquet")
    got = jobs.stream_union_watermark(spark, live, max_files_per_trigger=1)
    marks = {r["seq"]: r["watermark_ms"] for r in got.collect()}
    assert marks == {1: None, 2: None, 3: 5000, 4: 5000, 5: 18000}


def test_late_rows_go_to_the_side_table(spark):
    """Made-up click batches: a click for the first minute arriving after
    event time reached 200 s is diverted; one arriving earlier is kept."""
    live = tempfile.mkdtemp(prefix="eventide-late-")
    schema = "seq long, user_name string, url string, ts_ms long"
    batches = [[(1, "u", "/a", 100_000)], [(2, "u", "/a", 10_000), (3, "u", "/b", 200_000)],
               [(4, "u", "/a", 20_000), (5, "u", "/b", 190_000)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{live}/stage{i}")
        part = [f for f in os.listdir(f"{live}/stage{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{live}/click_events.parquet", exist_ok=True)
        os.link(f"{live}/stage{i}/{part}", f"{live}/click_events.parquet/b{i}.parquet")
    late = jobs.stream_late_side_output(spark, live, max_files_per_trigger=1).collect()
    assert [(r["seq"], r["window_start_ms"], r["watermark_ms"]) for r in late] == [(4, 0, 198_000)]


def test_kafka_subscription_is_configured(spark):
    """With brokers given the jobs subscribe to the topic; the connector is
    not installed here, so only the reader's failure to find it is seen."""
    from eventide.sources.streams import kafka_stream

    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_stream(spark, "broker:9092", "web-clicks")


@pytest.mark.parametrize("name,table,statement", [
    ("stream_changelog_count", "click_events", rolling.CHANGELOG_COUNT_SQL),
    ("stream_rolling_cart_totals", "cart_updates", rolling.ROLLING_SUM_SQL),
    ("stream_previous_click", "click_events", rolling.KEYED_STATE_PREVIOUS_SQL),
])
def test_stateful_streams_on_odd_rows_across_restart(spark, odd, name, table, statement):
    df = _restart_run(spark, odd, table, getattr(jobs, name))
    assert_same_rows(df, statement, odd)


@pytest.mark.parametrize("name,statement", [
    ("stream_tumbling_user_pv", windowed.TUMBLING_USER_PV_SQL),
    ("stream_tumbling_uv_pv", windowed.TUMBLING_UV_PV_SQL),
    ("stream_session_user_pv", windowed.SESSION_USER_PV_SQL),
    ("stream_window_top_n", topn.WINDOW_TOP_N_SQL),
    ("stream_window_top_n_report", topn.WINDOW_TOP_N_REPORT_SQL),
])
def test_windowed_streams_keep_late_rows_across_restart(spark, name, statement):
    """Made-up clicks in three runs: one is five hours late, one has time 0."""
    live, out = tempfile.mkdtemp(prefix="eventide-late-"), tempfile.mkdtemp(prefix="eventide-late-out-")
    hour = 3_600_000
    runs = [[(1, "u", "/a", 10 * hour), (2, "u", "/b", 10 * hour + 1), (3, "v", "/a", 10 * hour + 2)],
            [(4, "u", "/a", 5 * hour), (5, "v", "/b", 0), (6, None, "/a", 10 * hour)],
            [(7, "u", "/b", 10 * hour + 3), (8, "u", None, 5 * hour + 1), (1, "u", "/a", 10 * hour)]]
    for rows in runs:
        spark.createDataFrame(rows, "seq long, user_name string, url string, ts_ms long").coalesce(1).write.mode(
            "append").parquet(f"{live}/click_events.parquet")
        got = getattr(jobs, name)(spark, live, out_dir=out)
    spark.read.parquet(f"{live}/click_events.parquet").coalesce(1).write.parquet(f"{out}/all")
    part = next(f for f in os.listdir(f"{out}/all") if f.endswith(".parquet"))
    os.makedirs(f"{out}/tables")
    os.link(f"{out}/all/{part}", f"{out}/tables/click_events.parquet")
    assert_same_rows(got, statement, f"{out}/tables")


def test_unfinished_writes_are_not_read(spark):
    """A stopped attempt leaves files without a published row; the next attempt counts
    once, also where Spark writes no success markers."""
    table = tempfile.mkdtemp(prefix="eventide-once-") + "/t"
    spark.conf.set("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.range(5).write.parquet(f"{table}/data/stopped")
        assert read_written(spark, table, "id long").count() == 0
        assert write_once(spark.range(5), table) and not write_once(spark.range(5), table)
        assert write_once(spark.range(3), table, part=7)
        assert read_written(spark, table, "id long").count() == 8
        assert read_written(spark, table, "id long", but=7).count() == 5
    finally:
        spark.conf.unset("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_hot_user_is_counted_by_many_tasks(spark):
    """Made-up clicks in two runs, with ranges of three rows: totals run on over ranges and runs."""
    live = {name: tempfile.mkdtemp(prefix="eventide-hot-out-") for name in ("stream_rolling_user_pv", "stream_changelog_count", "stream_running_leader")}
    folder, got = tempfile.mkdtemp(prefix="eventide-hot-"), {}
    spark.conf.set("eventide.prefix.rowsPerBucket", "3")
    try:
        for first in (0, 10):
            _arrive(spark, folder, "click_events", [(n, "v" if n % 10 == 4 else "u", None if n % 5 == 1 else "/a", n) for n in range(first, first + 10)])
            got = {name: getattr(jobs, name)(spark, folder, out_dir=out) for name, out in live.items()}
    finally:
        spark.conf.unset("eventide.prefix.rowsPerBucket")
    pv = {r.seq: r.pv for r in got["stream_rolling_user_pv"].collect()}
    of_u = {n: n + 1 - (n + 6) // 10 for n in range(20)}
    assert pv == of_u | {4: 1, 14: 2}
    leader = {r.seq: (r.leader_user, r.leader_pv) for r in got["stream_running_leader"].collect()}
    assert leader == {n: ("u", pv) for n, pv in of_u.items()}
    last = max((r.seq, r.sub, r.cnt) for r in got["stream_changelog_count"].where("user_name = 'u'").collect())
    assert last == (19, 1, 14)


@pytest.mark.parametrize("rows_per_bucket,reads", [("100", 2), ("4", 2), ("2", 4)])
def test_previous_clicks_read_a_micro_batch_few_times(spark, monkeypatch, rows_per_bucket, reads):
    """Made-up clicks of three users, one without a name, and of nobody.  With ranges of two
    rows the users are hot: the ranges are found, and their totals carried on, in two more reads."""
    live, out = tempfile.mkdtemp(prefix="eventide-reads-"), tempfile.mkdtemp(prefix="eventide-reads-out-")
    queries, run = [], jobs.run_until_caught_up
    monkeypatch.setattr(jobs, "run_until_caught_up", lambda writer: queries.append(run(writer)))
    _arrive(spark, live, "click_events", [(n, ["u", "", "v", None][n % 4], None if n == 4 else f"/{n}", n) for n in range(12)])
    spark.conf.set("eventide.prefix.rowsPerBucket", rows_per_bucket)
    try:
        got = jobs.stream_previous_click(spark, live, out_dir=out)
    finally:
        spark.conf.unset("eventide.prefix.rowsPerBucket")
    before = {r.seq: (r.user_name, r.prev_url, r.gap_ms) for r in got.collect()}
    assert before == {n: (["u", "", "v"][n % 4], None if n in (0, 1, 2, 8) else f"/{n - 4}", None if n < 4 else 4) for n in range(12) if n % 4 < 3}
    assert sum(p.numInputRows for p in queries[0].recentProgress) == reads * 12
