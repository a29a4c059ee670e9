"""The bucketed running aggregate equals a plain per-key window, whatever
the bucket size - including null keys, replayed rows and struct values."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.prefix import Agg, running, with_order_buckets
from eventide.sources.tables import carts, clicks
from tests.conftest import as_multiset


def _plain(df, keys, order, aggs):
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    out = df
    for a in aggs:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)
        fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[a.kind]
        col = fn(a.value).over(frame)
        if a.kind == "count":
            col = F.coalesce(col, F.lit(0))
        out = out.withColumn(a.name, col)
    return out


@pytest.mark.parametrize("rows_per_bucket", [1, 37, 500])
def test_keyed_running_matches_window(spark, odd, rows_per_bucket):
    df = carts(spark, odd)
    aggs = [Agg("s", "sum", F.col("quantity").cast("long")), Agg("c", "count", F.col("quantity")),
            Agg("mx", "max", F.col("quantity")), Agg("mn", "min", F.col("quantity")),
            Agg("best", "max", F.when(F.col("quantity").isNotNull(),
                                      F.struct("quantity", (-F.col("seq")).alias("t"), "item_ref"))),
            Agg("prev", "max", F.struct("seq", "item_ref"), inclusive=False)]
    got = running(df, ["user_name"], ["seq"], aggs, rows_per_bucket=rows_per_bucket)
    exp = _plain(df, ["user_name"], ["seq"], aggs)
    cols = ["seq", "user_name", "quantity", "item_ref", "s", "c", "mx", "mn", "best", "prev"]
    assert as_multiset(got.select(*cols).collect()) == as_multiset(exp.select(*cols).collect())


@pytest.mark.parametrize("rows_per_bucket", [50, 1000])
def test_global_running_matches_window(spark, sf001, rows_per_bucket):
    df = clicks(spark, sf001).dropDuplicates(["seq"])
    aggs = [Agg("mb", "max", F.col("ts_ms"), inclusive=False), Agg("n", "count", F.lit(1))]
    got = running(df, [], ["seq"], aggs, rows_per_bucket=rows_per_bucket, min_buckets=4)
    exp = _plain(df, [], ["seq"], aggs)
    cols = ["seq", "ts_ms", "mb", "n"]
    assert as_multiset(got.select(*cols).collect()) == as_multiset(exp.select(*cols).collect())


def test_buckets_follow_order(spark, sf001):
    df, nb = with_order_buckets(clicks(spark, sf001), "seq", 100)
    assert nb > 10
    spans = df.groupBy("_bucket").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("_bucket").collect()
    for a, b in zip(spans, spans[1:]):
        assert a["hi"] < b["lo"]


def test_hot_keys_hold_a_share_of_all_rows(spark, odd, monkeypatch):
    import eventide.operators.prefix as prefix

    monkeypatch.setattr(prefix, "HOT_SHARE", 0.05)
    df = carts(spark, odd)
    assert 1 <= prefix.hot_keys(df, ["user_name"], 5).count() <= 20
    aggs = [Agg("s", "sum", F.col("quantity").cast("long")), Agg("mx", "max", F.col("quantity"))]
    got = running(df, ["user_name"], ["seq"], aggs, rows_per_bucket=5)
    exp = _plain(df, ["user_name"], ["seq"], aggs)
    cols = ["seq", "user_name", "quantity", "item_ref", "s", "mx"]
    assert as_multiset(got.select(*cols).collect()) == as_multiset(exp.select(*cols).collect())


def test_buckets_for_a_full_64_bit_range(spark):
    rows = [(-(2**63) + 5, "k", 1), (-5, "k", 2), (0, "k", 3), (2**63 - 7, "k", 4), (2**63 - 1, "j", 5)]
    df = spark.createDataFrame(rows, "o long, k string, v long")
    got = running(df, ["k"], ["o"], [Agg("s", "sum", F.col("v"))], rows_per_bucket=1)
    assert sorted((r["o"], r["s"]) for r in got.collect()) == [
        (-(2**63) + 5, 1), (-5, 3), (0, 6), (2**63 - 7, 10), (2**63 - 1, 5)]


def test_far_off_values_do_not_stretch_the_ranges(spark):
    """Made-up times: a few rows with a broken clock (0) among two days of 2026."""
    df = spark.range(20_000).selectExpr("if(id % 4000 = 0, 0, 1772409600000 + id * 8640) as ts_ms")
    staged, n = with_order_buckets(df, "ts_ms", rows_per_bucket=500)
    sizes = [r["count"] for r in staged.groupBy("_bucket").count().collect()]
    assert n == 40 and max(sizes) <= 1000 and len(sizes) > 35
