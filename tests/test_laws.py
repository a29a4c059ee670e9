"""Jobs whose exact rows are left open are checked against their laws."""

from pyspark.sql import functions as F

from eventide.plans import ingest, transforms
from eventide.sources.tables import clicks
from tests.conftest import duckdb_rows


def test_generate_clicks_laws(spark, sf001):
    n = 20_000
    a = ingest.generate_clicks(spark, sf001, n=n, seed=7)
    rows = a.collect()
    assert sorted(r["seq"] for r in rows) == list(range(1, n + 1))
    users = {r[0] for r in duckdb_rows("SELECT user_name FROM user_profiles", sf001)[1]}
    urls = {r[0] for r in duckdb_rows("SELECT url FROM page_catalog", sf001)[1]}
    assert all(r["user_name"] in users and r["url"] in urls for r in rows)
    assert all(r["ts_ms"] == ingest.DEFAULT_START_MS + (r["seq"] - 1) * 1000 for r in rows)
    share = n / len(users)
    sd = (n * (1 / len(users)) * (1 - 1 / len(users))) ** 0.5
    counts = {}
    for r in rows:
        counts[r["user_name"]] = counts.get(r["user_name"], 0) + 1
    assert all(abs(counts.get(u, 0) - share) <= 5 * sd for u in users)
    # Same seed, different partitioning: same rows.  Another seed: other draws.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = ingest.generate_clicks(spark, sf001, n=n, seed=7).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))
    c = ingest.generate_clicks(spark, sf001, n=n, seed=8).collect()
    assert sorted(map(tuple, rows)) != sorted(map(tuple, c))


def test_partition_by_key_keeps_users_together(spark, sf001):
    df = transforms.partition_by_key(spark, sf001)
    assert df.count() == clicks(spark, sf001).count()
    spread = df.groupBy("user_name").agg(F.count_distinct("partition_id").alias("p"))
    assert spread.filter("p > 1").count() == 0


def test_partition_custom_places_rows_by_seq_parity(spark, sf001):
    df = transforms.partition_custom(spark, sf001)
    assert df.count() == clicks(spark, sf001).count()
    assert df.filter(F.col("partition_id") != F.pmod("seq", F.lit(2))).count() == 0
    assert {r[0] for r in df.select("partition_id").distinct().collect()} <= {0, 1}


def test_partition_rebalance_is_even(spark, sf001):
    rows = transforms.partition_rebalance(spark, sf001).collect()
    total = clicks(spark, sf001).count()
    assert sorted(r["partition_id"] for r in rows) == list(range(16))
    assert sum(r["rows"] for r in rows) == total
    assert all(abs(r["rows"] - total / 16) <= 0.05 * total / 16 for r in rows)


def test_rich_map_keeps_rows_and_tags_tasks(spark, sf001):
    df = transforms.rich_map(spark, sf001)
    src = clicks(spark, sf001)
    assert df.count() == src.count()
    n_tasks = src.rdd.getNumPartitions()
    idx = {r[0] for r in df.select("task_index").distinct().collect()}
    assert idx <= set(range(n_tasks))
    assert sorted(map(tuple, df.select("seq", "ts_ms").collect()), key=repr) == \
        sorted(map(tuple, src.select("seq", "ts_ms").collect()), key=repr)


def test_sliding_views_sum_to_twice_the_rows(spark, odd):
    from eventide.plans import windowed
    total = windowed.sliding_url_views(spark, odd).agg(F.sum("views")).first()[0]
    rows = clicks(spark, odd).filter(F.col("url").isNotNull() & F.col("ts_ms").isNotNull()).count()
    assert total == 2 * rows


def test_last_running_sum_equals_grouped_sum(spark, odd):
    """The user's last row carries the grouped sum.  Copies of the last
    arrival are told apart only by processing order, so one of them does."""
    from pyspark.sql import Window
    from eventide.plans import rolling
    from eventide.sources.tables import carts

    df = rolling.rolling_sum(spark, odd)
    last = (df.withColumn("_m", F.max("seq").over(Window.partitionBy("user_name")))
              .filter(F.col("seq") == F.col("_m"))
              .groupBy("user_name").agg(F.collect_set("running_sum").alias("sums")))
    candidates = {r["user_name"]: set(r["sums"]) for r in last.collect()}
    grouped = carts(spark, odd).filter(F.col("user_name").isNotNull()).groupBy("user_name") \
        .agg(F.sum("quantity").alias("total"))
    for r in grouped.collect():
        if r["total"] is None:
            assert not candidates[r["user_name"]]
        else:
            assert r["total"] in candidates[r["user_name"]], r


def test_replaying_the_changelog_gives_the_grouped_count(spark, odd):
    from eventide.plans import rolling, sql

    # Copies of one arrival share seq and sub; within a seq the insert comes
    # first and each retraction of count c is followed by the update to c + 1.
    def order(r):
        return (r["seq"], r["op"] != "+I", r["cnt"] - r["sub"], r["sub"])

    state = {}
    for r in sorted(rolling.changelog_count(spark, odd).collect(), key=order):
        if r["op"] == "-U":
            assert state[r["user_name"]] == r["cnt"]
            del state[r["user_name"]]
        else:
            assert r["user_name"] not in state
            state[r["user_name"]] = r["cnt"]
    grouped = {r["user_name"]: r["cnt"] for r in sql.sql_group_count(spark, odd).collect()}
    assert state == grouped


def test_routes_partition_the_input(spark, odd):
    df = transforms.split_side_outputs(spark, odd)
    counts = {r["route"]: r["count"] for r in df.groupBy("route").count().collect()}
    assert set(counts) <= {"hot_a", "hot_b", "main"}
    assert sum(counts.values()) == clicks(spark, odd).count()


def test_dense_index_numbers_rows_in_order(spark):
    from eventide.operators.indexing import with_dense_index

    values = [f"user-{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(7)
    rows = with_dense_index(df, "name", "i").collect()
    assert sorted((r["i"], r["name"]) for r in rows) == list(enumerate(sorted(values)))


def test_command_line_runs_a_job_once(spark, sf001, capsys):
    import tempfile
    from eventide.__main__ import main
    from eventide.jobs import JOBS
    from eventide.plans import topn
    from tests.conftest import assert_same_rows

    assert "window_top_n" in JOBS and "keyed_process_timer" in JOBS
    out = tempfile.mkdtemp(prefix="eventide-cli-") + "/top"
    assert main(["window_top_n", sf001, out]) == 0
    assert main(["window_top_n", sf001, out]) == 0
    printed = capsys.readouterr().out
    assert "written to" in printed and "already complete" in printed
    assert main(["window_top_n", sf001, tempfile.mkdtemp(prefix="eventide-cli-")]) == 1
    assert "nothing was written" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(out), topn.WINDOW_TOP_N_SQL, sf001)


def test_command_line_lists_every_job(capsys):
    from eventide.__main__ import main
    from eventide.jobs import JOBS

    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
