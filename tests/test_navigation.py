"""Page transitions, related products, search terms and the revenue cube."""

import os

import pytest

from eventide.functions.columns import decode_form_value, lower_each
from eventide.plans import navigation, reports
from eventide.sources.tables import CLICK_EVENTS
from tests.conftest import assert_same_rows, data_root

MINUTE = 60_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(navigation, "page_flow"), (navigation, "related_products"),
                                         (reports, "search_term_report"), (reports, "revenue_cube")])
def test_job_matches_sql(spark, folder, module, name):
    data = os.path.join(data_root(), folder)
    assert_same_rows(getattr(module, name)(spark, data), getattr(module, name.upper() + "_SQL"), data)


def test_page_flow_with_a_split_user(spark, odd):
    from eventide.operators.prefix import ROWS_PER_BUCKET_CONF

    spark.conf.set(ROWS_PER_BUCKET_CONF, "97")
    try:
        assert_same_rows(navigation.page_flow(spark, odd), navigation.PAGE_FLOW_SQL, odd)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


def test_page_flow_of_two_sessions(spark, tmp_path):
    # Made up for the test: one user with two sessions, a replayed click and a page led to by itself.
    rows = [(1, "u", "/a?x=1", 0), (2, "u", "/b", MINUTE), (2, "u", "/b", MINUTE), (3, "u", "/b?y", 2 * MINUTE),
            (4, "u", "/a", 33 * MINUTE), (5, None, "/a", 0), (6, "u", None, 3 * MINUTE), (7, "u", "/a", None)]
    spark.createDataFrame(rows, CLICK_EVENTS).write.parquet(f"{tmp_path}/click_events.parquet")
    got = {(r.from_page, r.to_page): (r.moves, r.share) for r in navigation.page_flow(spark, str(tmp_path)).collect()}
    assert got == {(None, "/a"): (2, 1.0), ("/a", "/b"): (1, 0.5), ("/b", "/b"): (1, 0.5), ("/b", None): (1, 0.5),
                   ("/a", None): (1, 0.5)}


def test_decoded_values(spark):
    cases = {"a+b": "a b", "%2B%25": "+%", "%C3%84x": "Äx", "Ä%20é": "Ä é", "": "", "%": None, "%4": None, "%+1": None, "%zz": None,
             "%FF": None, "%C3": None, "100%25%": None, "%EF%BF%BD": "�", "%c3%a4": "ä"}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", decode_form_value("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_lower_case_by_character(spark):
    row = spark.createDataFrame([("ΑΣ İÄ",)], "v string").select(lower_each("v")).first()
    assert row[0] == "ασ iä"


def test_a_crawler_session_is_paired_in_blocks(spark, sf001, tmp_path):
    """The clicks with one more, made-up user who views the whole catalog in one session."""
    catalog = spark.read.parquet(f"{sf001}/page_catalog.parquet")
    clicks = spark.read.parquet(f"{sf001}/click_events.parquet")
    crawler = catalog.selectExpr("9000000000000 + hash(url) AS seq", "'made-up crawler' AS user_name", "url", "1772400000000 + pmod(hash(url), 60000) AS ts_ms")
    for name, df in (("page_catalog", catalog), ("click_events", clicks.unionByName(crawler))):
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        part = next(f for f in os.listdir(f"{tmp_path}/{name}") if f.endswith(".parquet"))
        os.link(f"{tmp_path}/{name}/{part}", f"{tmp_path}/{name}.parquet")
    for block in (7, 10_000):
        assert_same_rows(navigation.related_products(spark, str(tmp_path), block=block), navigation.RELATED_PRODUCTS_SQL, str(tmp_path))
