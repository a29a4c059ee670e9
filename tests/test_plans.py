"""Physical plan checks: the jobs keep work in the JVM, push filters and
column selection into the scan, limit top-N groups before the shuffle, and
shuffle the raw rows once in bucketed prefixes."""

import re

import pytest

from eventide.plans import  rolling, sql, text, topn, transforms, windowed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, sf001):
    plan = plan_of(transforms.filter_user(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_name), EqualTo(user_name,vexa_prime)]" in plan
    plan = plan_of(transforms.table_select(spark, sf001))
    assert "ReadSchema: struct<user_name:string,url:string>" in plan
    plan = plan_of(topn.window_top_n(spark, sf001))
    assert "ReadSchema: struct<url:string,ts_ms:bigint>" in plan


def test_top_n_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(topn.window_top_n(spark, sf001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_bucketed_prefix_shuffles_raw_rows_once(spark, sf001):
    from eventide.operators.prefix import ROWS_PER_BUCKET_CONF

    spark.conf.set(ROWS_PER_BUCKET_CONF, "500")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(rolling.rolling_user_pv(spark, sf001))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Exchanges keyed by (key, bucket): one carries the click rows, the
    # others carry per-bucket totals (partial aggregates) or the carry table.
    lines = plan.split("\n")
    raw = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(_kv_0" in line and "_bucket" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not any(tag in child for tag in ("HashAggregate", "Window [", "_carry_")):
                raw.append(line)
    assert len(raw) == 1, plan
    assert "SortMergeJoin [_kv_0" in plan


def test_sessions_window_over_bucket_summaries_only(spark, sf001):
    plan = plan_of(windowed.session_user_pv(spark, sf001))
    lines = plan.split("\n")
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert windows
    for i in windows:
        below = "\n".join(lines[i:i + 6])
        assert "HashAggregate" in below, below
