import pytest

from eventide.plans import rolling
from tests.conftest import assert_same_rows

CASES = [
    ("rolling_sum", rolling.ROLLING_SUM_SQL),
    ("rolling_max", rolling.ROLLING_MAX_SQL),
    ("rolling_min", rolling.ROLLING_MIN_SQL),
    ("rolling_max_by", rolling.ROLLING_MAX_BY_SQL),
    ("rolling_min_by", rolling.ROLLING_MIN_BY_SQL),
    ("rolling_max_field", rolling.ROLLING_MAX_FIELD_SQL),
    ("rolling_user_pv", rolling.ROLLING_USER_PV_SQL),
    ("running_leader", rolling.RUNNING_LEADER_SQL),
    ("keyed_state_previous", rolling.KEYED_STATE_PREVIOUS_SQL),
    ("count_window", rolling.COUNT_WINDOW_SQL),
    ("sliding_count_window", rolling.SLIDING_COUNT_WINDOW_5_2_SQL),
    ("global_window", rolling.GLOBAL_WINDOW_SQL),
    ("changelog_count", rolling.CHANGELOG_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_rolling_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(rolling, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_rolling_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(rolling, name)(spark, odd), sql, odd)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_rolling_matches_sql_with_small_buckets(spark, odd, name, sql):
    """Force many arrival ranges so the carry between ranges is exercised."""
    from eventide.operators.prefix import ROWS_PER_BUCKET_CONF

    spark.conf.set(ROWS_PER_BUCKET_CONF, "97")
    try:
        assert_same_rows(getattr(rolling, name)(spark, odd), sql, odd)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("size,slide", [(1, 1), (3, 1), (4, 4), (5, 3), (2, 5)])
def test_count_windows_of_any_size_and_slide(spark, odd, size, slide):
    from eventide.operators.prefix import ROWS_PER_BUCKET_CONF

    spark.conf.set(ROWS_PER_BUCKET_CONF, "97")
    try:
        statement = rolling.SLIDING_COUNT_WINDOW_SQL.format(size=size, slide=slide)
        assert_same_rows(rolling.count_window(spark, odd, size, slide), statement, odd)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
