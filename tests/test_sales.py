"""Visitors online and coming back, products from view to purchase, and revenue by campaign."""

import os

import pytest

from eventide.plans import sales, visitors
from eventide.sources.tables import CART_UPDATES, CLICK_EVENTS, PAGE_CATALOG, PURCHASE_EVENTS
from tests.conftest import assert_same_rows, data_root

DAY = 86_400_000


def write(folder, name, rows, schema):
    """One Parquet file, which both engines can read."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(schema), strict=True)], names=schema.names),
                   f"{folder}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(visitors, "online_visitors"), (visitors, "visitor_retention"),
                                         (sales, "product_performance"), (sales, "campaign_revenue")])
def test_job_matches_sql(spark, folder, module, name):
    data = os.path.join(data_root(), folder)
    assert_same_rows(getattr(module, name)(spark, data), getattr(module, name.upper() + "_SQL"), data)


def test_online_visitors_balance(spark, sf001):
    rows = {r.minute_start_ms: r for r in visitors.online_visitors(spark, sf001).collect()}
    for minute, r in rows.items():
        before = rows.get(minute - 60_000)
        assert r.online == r.started + (before.online - before.ended if before else 0)


def test_a_session_over_hours_and_quiet_minutes(spark, tmp_path):
    # Made up for the test: clicks 25 minutes apart from 23:50 on the day before the epoch.
    rows = [(i, "u", "/", -600_000 + i * 1_500_000) for i in range(6)] + [(9, "v", "/", 0), (10, None, "/", 0), (11, "v", "/", None)]
    write(tmp_path, "click_events", rows, CLICK_EVENTS)
    got = visitors.online_visitors(spark, str(tmp_path))
    assert_same_rows(got, visitors.ONLINE_VISITORS_SQL, str(tmp_path))
    found = {r.minute_start_ms // 60_000: tuple(r)[1:] for r in got.collect()}
    assert sorted(found) == list(range(-10, 116)) and found[-10] == (1, 1, 0) and found[0] == (2, 1, 1) and found[115] == (1, 0, 1)


def test_campaigns_of_a_purchase(spark, tmp_path):
    # Made up for the test.
    clicks = [(1, "u", "/a?x=1&ref=mail&ref=no", 0), (2, "u", "/a?ref=ad", DAY), (3, "u", "/a?ref=mail", 2 * DAY), (4, "u", "/a?ref=&ref=no", DAY),
              (5, "u", "/ref=no", DAY), (6, "u", "/a?b?ref=no&xref=no", DAY), (7, "v", "/a?ref=%41?b", 5), (8, None, "/a?ref=no", 5), (9, "u", None, 5)]
    sold = [(1, 1, "u", None, DAY, 100, "EUR"), (1, 1, "u", None, DAY, 100, "EUR"), (2, 2, "u", None, DAY + 1, 7, "EUR"), (3, 3, "u", None, 3 * DAY, 9, None),
            (4, 4, "u", None, 3 * DAY + 1, 5, "EUR"), (5, 5, "v", None, 4, 3, "EUR"), (6, 6, "v", None, 5, 3, "EUR"), (7, 7, "v", None, 5, -3, "EUR"),
            (8, 8, None, None, 5, 11, "EUR")]
    write(tmp_path, "click_events", clicks, CLICK_EVENTS)
    write(tmp_path, "purchase_events", sold, PURCHASE_EVENTS)
    got = {(r.campaign, r.currency): (r.purchases, r.revenue_cents) for r in sales.campaign_revenue(spark, str(tmp_path)).collect()}
    assert got == {("mail", "EUR"): (1, 50.0), ("ad", "EUR"): (2, 57.0), ("mail", None): (1, 9.0), ("%41?b", "EUR"): (1, 3.0), (None, "EUR"): (3, 19.0)}


def test_products_without_activity_and_shared_numbers(spark, tmp_path):
    # Made up for the test.
    write(tmp_path, "page_catalog", [("/p/7-a", "product", ""), ("/p/7-b", "product", ""), ("/p/x", "product", ""), ("/", "home", "")], PAGE_CATALOG)
    write(tmp_path, "click_events", [(1, "u", "/p/7-a?q", 0), (1, "u", "/p/7-a?q", 0), (2, None, "/p/7-a", 0), (3, "w", "/p/7-a", None), (4, "u", "/", 0)], CLICK_EVENTS)
    write(tmp_path, "cart_updates", [(1, "u", 3, "sku-7"), (2, "w", -1, "sku-7"), (3, None, 2, "sku-7"), (4, "w", None, "sku-7"), (5, "w", 1, "sku-07")], CART_UPDATES)
    write(tmp_path, "purchase_events", [(1, 1, "u", "/p/7-a", 0, 0, "EUR"), (2, 2, "z", "/p/7-a?x", 0, 5, "EUR"), (3, 3, "w", "/p/7-a", 0, -5, "EUR"),
                                               (4, 4, "u", None, 0, 5, "EUR")], PURCHASE_EVENTS)
    got = sales.product_performance(spark, str(tmp_path))
    assert_same_rows(got, sales.PRODUCT_PERFORMANCE_SQL, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {("/p/7-a", 3, 2, 4, 1, 2, 1, 2, 0.5), ("/p/7-b", 0, 0, 4, 1, 0, 0, 0, None), ("/p/x", 0, 0, 0, 0, 0, 0, 0, None)}
