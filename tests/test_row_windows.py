"""Windows and sessions of rows per key that are cut into blocks or buckets."""

from pyspark.sql import functions as F

from eventide.operators.prefix import Agg, running
from eventide.operators.windows import assign_sessions, overlapping_count_windows


def test_count_windows_reach_over_block_borders(spark):
    rows = spark.range(40).select(F.lit("u").alias("user"), F.col("id").alias("seq"))
    found = overlapping_count_windows(rows, "user", "seq", 5, 2, {"all": F.collect_list("seq")}, rows_per_block=7)
    expected = [(k + 1, list(range(2 * k, 2 * k + 5))) for k in range(18)]
    assert sorted((r.window_no, r["all"]) for r in found.collect()) == expected


def test_sessions_count_copies_once_and_add_columns_of_the_key(spark):
    clicks = [("u", 1, 0), ("u", 2, 60), ("u", 2, 60), ("u", 3, 130), ("u", 4, 131), ("u", 4, 131), ("u", 5, 900), ("v", 6, 5)]
    about = spark.createDataFrame([("u", "x")], "user string, kind string")
    found = assign_sessions(spark.createDataFrame(clicks, "user string, seq long, ms long"), "user", "ms", "seq", 100, about)
    assert sorted((r.seq, r.session_start_ms, r.session_index, r.kind) for r in found.collect()) == [
        (1, 0, 1, "x"), (2, 0, 2, "x"), (3, 0, 3, "x"), (4, 0, 4, "x"), (5, 900, 1, "x"), (6, 5, 1, None)]


def test_running_aggregates_have_a_task_for_each_bucket_of_rows(spark):
    rows = spark.range(2000).select(F.col("id").alias("seq"), (F.col("id") % 50).alias("user"))
    assert running(rows, ["user"], ["seq"], [Agg("n", "count", F.lit(1))], rows_per_bucket=100).rdd.getNumPartitions() >= 20
    assert running(rows, [], ["seq"], [Agg("n", "count", F.lit(1))], rows_per_bucket=100).rdd.getNumPartitions() >= 20
