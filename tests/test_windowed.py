import pytest

from eventide.plans import windowed
from tests.conftest import assert_same_rows

CASES = [
    ("tumbling_user_pv", windowed.TUMBLING_USER_PV_SQL),
    ("tumbling_uv_pv", windowed.TUMBLING_UV_PV_SQL),
    ("window_apply", windowed.WINDOW_APPLY_SQL),
    ("sliding_url_views", windowed.SLIDING_URL_VIEWS_SQL),
    ("session_user_pv", windowed.SESSION_USER_PV_SQL),
    ("window_all", windowed.WINDOW_ALL_SQL),
    ("window_early_results", windowed.WINDOW_EARLY_RESULTS_SQL),
    ("window_keep_last", windowed.WINDOW_KEEP_LAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_windowed_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(windowed, name)(spark, sf001), sql, sf001)


def test_window_process_counts_like_apply(spark, sf001):
    df = windowed.window_process(spark, sf001)
    assert_same_rows(df, windowed.WINDOW_APPLY_SQL, sf001, drop=("processed_at",))


def test_approx_window_uv_within_five_percent(spark, sf001):
    from tests.conftest import duckdb_rows
    got = {r["window_start_ms"]: (r["pv"], r["uv_approx"])
           for r in windowed.approx_window_uv(spark, sf001).collect()}
    _, exact = duckdb_rows(
        "SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS w, count(*), count(DISTINCT user_name) "
        "FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1", sf001)
    assert len(got) == len(exact)
    for w, pv, uv in exact:
        assert got[w][0] == pv
        assert abs(got[w][1] - uv) <= 0.05 * uv


def test_apply_to_windows_sees_whole_groups(spark):
    """Groups cut by Arrow batch boundaries are carried over, so the
    function always receives every row of a group (tiny batches here)."""
    from pyspark.sql.types import LongType, StructField, StructType
    from eventide.operators.window_functions import apply_to_windows

    rows = [(k % 7, k % 3, i) for k in range(200) for i in range(k % 5 + 1)]
    df = spark.createDataFrame(rows, "a long, b long, v long")
    schema = StructType([StructField("a", LongType()), StructField("b", LongType()), StructField("n", LongType()),
                         StructField("calls", LongType())])

    def fn(pdf):
        out = pdf.groupby(["a", "b"]).size().reset_index(name="n")
        out["calls"] = 1
        return out

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = apply_to_windows(df, ["a", "b"], fn, schema).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen = {}
    for r in got:
        assert (r["a"], r["b"]) not in seen, "a group was split across calls"
        seen[(r["a"], r["b"])] = r["n"]
    exp = {}
    for a, b, _ in rows:
        exp[(a, b)] = exp.get((a, b), 0) + 1
    assert seen == exp


def test_daily_uv_from_hourly_sketches(spark, sf001):
    from tests.conftest import duckdb_rows
    got = {r["day"]: (r["pv"], r["uv_approx"]) for r in windowed.approx_daily_uv(spark, sf001).collect()}
    _, exact = duckdb_rows(
        "SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE), count(*), count(DISTINCT user_name) "
        "FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1", sf001)
    assert len(got) == len(exact)
    for day, pv, uv in exact:
        assert got[day][0] == pv
        assert abs(got[day][1] - uv) <= 0.05 * uv


def test_keyed_fold_matches_running_sum(spark, odd):
    """An arbitrary fold (here addition that treats null as absent) gives the
    same per-row values as the bucketed running sum."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructField, StructType
    from eventide.operators.window_functions import keyed_fold
    from eventide.plans import rolling
    from eventide.sources.tables import carts
    from tests.conftest import as_multiset

    def add(acc, v):
        if v is None:
            return acc
        return v if acc is None else acc + v

    df = carts(spark, odd).filter(F.col("user_name").isNotNull()).select(
        "seq", "user_name", "quantity", "item_ref", F.col("quantity").cast("long").alias("q"))
    schema = StructType(df.schema.fields + [StructField("running_sum", LongType())])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = keyed_fold(df, "user_name", ["seq"], add, "q", "running_sum", schema).drop("q").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    exp = rolling.rolling_sum(spark, odd).collect()
    assert as_multiset(got) == as_multiset(exp)
