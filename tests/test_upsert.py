"""Upserts by key: only what changed is written, and replays change nothing."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from eventide.operators.upsert import current_version, read_current, upsert
from tests.conftest import as_multiset

SCHEMA = "user_name string, pv long"


def test_upsert_merges_by_key_and_replays_cleanly(spark):
    table = tempfile.mkdtemp(prefix="eventide-upsert-") + "/t"
    assert read_current(spark, table, ["user_name"]) is None
    upsert(spark, spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], SCHEMA), table, ["user_name"], version=0)
    upsert(spark, spark.createDataFrame([("b", 5), ("c", 1), (None, 10)], SCHEMA), table, ["user_name"], version=1)
    after = as_multiset(read_current(spark, table, ["user_name"]).collect())
    assert after == as_multiset([("a", 1), ("b", 5), ("c", 1), (None, 10)])
    # The same micro-batch processed again after a restart rewrites version 1.
    upsert(spark, spark.createDataFrame([("b", 5), ("c", 1), (None, 10)], SCHEMA), table, ["user_name"], version=1)
    assert as_multiset(read_current(spark, table, ["user_name"]).collect()) == after
    assert current_version(spark, table) == 1
    # Without an explicit version the next one is appended.
    assert upsert(spark, spark.createDataFrame([("a", 7)], SCHEMA), table, ["user_name"]) == 2
    assert as_multiset(read_current(spark, table, ["user_name"]).collect()) == as_multiset(
        [("a", 7), ("b", 5), ("c", 1), (None, 10)])


def _files(table):
    return {f"{at}/{f}": os.path.getsize(f"{at}/{f}") for at, _, names in os.walk(f"{table}/data") for f in names if f.endswith(".parquet")}


def test_a_small_change_writes_one_small_file(spark):
    table = tempfile.mkdtemp(prefix="eventide-upsert-") + "/t"
    upsert(spark, spark.range(200_000).selectExpr("id", "id * 2 AS n"), table, ["id"], version=0)
    before = _files(table)
    change = spark.createDataFrame([(7, 0)], "id long, n long")
    for _ in range(2):
        upsert(spark, change, table, ["id"], version=1)
        added = {name: size for name, size in _files(table).items() if name not in before}
        assert len(added) == 1 and max(added.values()) < min(before.values()) / 4
    assert read_current(spark, table, ["id"]).where("id = 7").first().n == 0
    assert read_current(spark, table, ["id"]).count() == 200_000


def test_many_versions_equal_a_dictionary(spark):
    """Random made-up updates and removals, several rows for a key, some in one slot."""
    table = tempfile.mkdtemp(prefix="eventide-upsert-") + "/t"
    draw, expected = random.Random(5), {}
    for version in range(12):
        rows = []
        for key in draw.sample([None, *range(12)], draw.choice([1, 2, 9])):
            gone, values = draw.random() < 0.3, draw.sample(range(100), 2)
            rows += [(key, v, gone) for v in values]
            expected[key] = [] if gone else values
        updates = spark.createDataFrame(rows, "k long, v long, _gone boolean")
        upsert(spark, updates, table, ["k"], version=version, slot=F.coalesce(F.col("k"), F.lit(0)) % 3)
    left = [(k, v) for k, values in expected.items() for v in values]
    assert as_multiset(read_current(spark, table, ["k"]).select("k", "v").collect()) == as_multiset(left)
    first = read_current(spark, table, ["k"], slots=[1])
    assert as_multiset(first.select("k", "v").collect()) == as_multiset([r for r in left if (r[0] or 0) % 3 == 1])
    upsert(spark, updates.limit(0), table, ["k"], version=99)
    assert read_current(spark, table, ["k"]).count() == len(left) and current_version(spark, table) == 99
