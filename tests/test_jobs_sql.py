"""Every job with a SQL statement of its result is checked against DuckDB."""

import pytest

from eventide.plans import ingest, lateness, sql, text
from tests.conftest import assert_same_rows


def test_hourly_url_report(spark, sf001):
    from eventide.plans import reports
    assert_same_rows(reports.hourly_url_report(spark, sf001), reports.HOURLY_URL_REPORT_SQL, sf001)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, folder):
    import os
    from eventide.plans import reports
    from tests.conftest import data_root, duckdb_rows
    d = os.path.join(data_root(), folder)
    got = {r["url"]: r["views_approx"] for r in reports.approx_heavy_hitter_urls(spark, d).collect()}
    _, exact = duckdb_rows("SELECT url, count(*) FROM click_events WHERE url IS NOT NULL GROUP BY url", d)
    n = sum(c for _, c in exact)
    exact = dict(exact)
    for url, c in exact.items():
        if c >= 0.011 * n:
            assert url in got
        if c < 0.009 * n:
            assert url not in got
    for url, est in got.items():
        assert abs(est - exact[url]) <= 0.001 * n


def test_heavy_hitters_bounded_error_with_small_sketch(spark, sf001):
    """With far fewer tracked items than distinct urls the sketch is
    approximate; its error stays within the sketch's stated bound."""
    from eventide.plans import reports
    from eventide.sources.tables import clicks
    from tests.conftest import duckdb_rows
    got = {r["url"]: r["views_approx"] for r in reports.heavy_hitters(clicks(spark, sf001), "url",
                                                                      max_tracked=64).collect()}
    _, exact = duckdb_rows("SELECT url, count(*) FROM click_events WHERE url IS NOT NULL GROUP BY url", sf001)
    n = sum(c for _, c in exact)
    exact = dict(exact)
    for url, est in got.items():
        assert abs(est - exact[url]) <= 3.5 / 64 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_union_watermark_and_builtins(spark, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same_rows(lateness.union_watermark(spark, d), lateness.UNION_WATERMARK_SQL, d)
    assert_same_rows(sql.sql_builtin_functions(spark, d), sql.SQL_BUILTIN_FUNCTIONS_SQL, d)


@pytest.mark.parametrize("name", ["event_time_watermark", "window_allowed_lateness", "late_side_output",
                                  "click_quality_report", "union_watermark"])
def test_global_prefix_jobs_with_small_buckets(spark, odd, name):
    from eventide.operators.prefix import ROWS_PER_BUCKET_CONF

    module = ingest if name == "click_quality_report" else lateness
    statement = getattr(module, name.upper() + "_SQL")
    spark.conf.set(ROWS_PER_BUCKET_CONF, "113")
    try:
        assert_same_rows(getattr(module, name)(spark, odd), statement, odd)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["session_bounce_rate", "page_dwell_time", "bot_traffic_share", "session_funnel"])
def test_engagement_jobs(spark, folder, name):
    import os
    from eventide.plans import engagement
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(engagement, name)(spark, d), getattr(engagement, name.upper() + "_SQL"), d)
