"""Joins that return every pair of rows close in time."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join, window_join

HOUR = 3_600_000


@pytest.fixture(scope="module")
def sides(spark):
    """One user's 1,500 clicks and 900 purchases of two hours, made up for the test."""
    at = F.pmod(F.xxhash64("id"), F.lit(2 * HOUR)) - HOUR
    left = spark.range(1500).select(F.lit("u").alias("user"), F.col("id").alias("click"), at.alias("click_ms")).localCheckpoint()
    right = spark.range(5000, 5900).select(F.lit("u").alias("user"), F.col("id").alias("buy"), at.alias("buy_ms")).localCheckpoint()
    return left, right


@pytest.mark.parametrize("join,near", [
    (lambda left, right: interval_join(left, right, "user", "click_ms", "buy_ms", 0, HOUR), lambda c, b: 0 <= b - c <= HOUR),
    (lambda left, right: interval_join(left, right, "user", "click_ms", "buy_ms", -7, 900), lambda c, b: -7 <= b - c <= 900),
    (lambda left, right: window_join(left, right, "user", "click_ms", "buy_ms", HOUR), lambda c, b: c // HOUR == b // HOUR),
    (lambda left, right: window_join(left, right, "user", "click_ms", "buy_ms", 7), lambda c, b: c // 7 == b // 7),
], ids=["interval", "short interval", "window", "short window"])
def test_every_pair_of_a_busy_user_once(sides, join, near):
    left, right = (rows.collect() for rows in sides)
    expected = sorted((c.click, b.buy) for c in left for b in right if near(c.click_ms, b.buy_ms))
    assert sorted((r.click, r.buy) for r in join(*sides).select("click", "buy").collect()) == expected


def test_left_rows_without_partner_are_kept(spark):
    left = spark.createDataFrame([("u", 1, 100), ("u", 2, 900), ("v", 3, 100)], "user string, click long, click_ms long")
    right = spark.createDataFrame([("u", 7, 105), ("u", 8, 110)], "user string, buy long, buy_ms long")
    found = interval_join(left, right, "user", "click_ms", "buy_ms", 0, 10, how="left").select("click", "buy")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 7), (1, 8), (2, None), (3, None)]


@pytest.mark.parametrize("join", [lambda left, right: interval_join(left, right, "user", "click_ms", "buy_ms", 0, HOUR),
                                  lambda left, right: window_join(left, right, "user", "click_ms", "buy_ms", HOUR)], ids=["interval", "window"])
def test_very_many_pairs_make_small_files(sides, tmp_path, join):
    pairs = join(*sides)
    pairs.write.parquet(str(tmp_path / "pairs"))
    size = sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet"))
    assert size < pairs.count()
