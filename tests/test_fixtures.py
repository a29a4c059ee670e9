"""Small hand-built inputs with answers worked out by hand.

All rows below are made up for the tests.
"""

import os
import tempfile

import pytest

from eventide.plans import rolling, sql, text, topn, transforms, windowed
from eventide.sources.tables import SCHEMAS

# Three visitors of a tea shop: a click on a window's border, ties and pauses.
CLICK_LOG = [
    (1, "ida", "/tea", 400), (2, "omar", "/cups", 1300), (3, "ida", "/pots/7", 2100), (4, "lena", "/tea", 4900),
    (5, "omar", "/tea", 5000), (6, "ida", "/cups", 6200), (7, "ida", "/tea", 9100), (8, "lena", "/pots/7", 12500),
]


def _tables(spark, **tables):
    d = tempfile.mkdtemp(prefix="eventide-fixture-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


@pytest.fixture(scope="module")
def click_log(spark):
    return _tables(spark, click_events=CLICK_LOG)


def test_routes(spark):
    rows = [(1, "vexa_prime", "/", 1), (2, " vexa_prime", "/", 2), (3, "kolt_runner", "/", 3),
            (4, None, "/", 4), (5, "VEXA_PRIME", "/", 5), (5, "VEXA_PRIME", "/", 5)]
    d = _tables(spark, click_events=rows)
    got = sorted((r["seq"], r["route"]) for r in transforms.split_side_outputs(spark, d).collect())
    assert got == [(1, "hot_a"), (2, "main"), (3, "hot_b"), (4, "main"), (5, "main"), (5, "main")]


def test_rolling_pv_and_leader(spark, click_log):
    pv = [r["pv"] for r in sorted(rolling.rolling_user_pv(spark, click_log).collect(), key=lambda r: r["seq"])]
    assert pv == [1, 1, 2, 1, 2, 3, 4, 2]
    lead = sorted(rolling.running_leader(spark, click_log).collect(), key=lambda r: r["seq"])
    assert [(r["leader_user"], r["leader_pv"]) for r in lead] == [
        ("ida", 1), ("omar", 1), ("ida", 2), ("ida", 2), ("omar", 2), ("ida", 3), ("ida", 4), ("ida", 4)]


def test_rolling_max_field_keeps_first_fields(spark, click_log):
    rows = [r for r in rolling.rolling_max_field(spark, click_log).collect() if r["user_name"] == "ida"]
    last = max(rows, key=lambda r: r["seq"])
    assert (last["first_url"], last["max_ts_ms"]) == ("/tea", 9100)


def test_tumbling_and_uv(spark, click_log):
    pv = sorted((r["window_start_ms"], r["user_name"], r["pv"]) for r in
                windowed.tumbling_user_pv(spark, click_log).collect())
    assert pv == [(0, "ida", 2), (0, "lena", 1), (0, "omar", 1), (5000, "ida", 2), (5000, "omar", 1), (10000, "lena", 1)]
    uv = sorted((r["window_start_ms"], r["pv"], r["uv"], r["uv_per_pv"]) for r in
                windowed.tumbling_uv_pv(spark, click_log).collect())
    assert uv == [(0, 4, 3, 0.75), (5000, 3, 2, 2 / 3), (10000, 1, 1, 1.0)]


def test_sliding_top_n_both_orders(spark, click_log):
    top = sorted((r["window_start_ms"], r["rank"], r["url"]) for r in topn.window_top_n(spark, click_log).collect())
    assert top == [(-5000, 1, "/tea"), (-5000, 2, "/cups"), (0, 1, "/tea"), (0, 2, "/cups"),
                   (5000, 1, "/tea"), (5000, 2, "/cups"), (10000, 1, "/pots/7")]
    low = sorted((r["window_start_ms"], r["rank"], r["url"])
                 for r in topn.window_top_n(spark, click_log, ascending=True).collect())
    assert low == [(-5000, 1, "/cups"), (-5000, 2, "/pots/7"), (0, 1, "/pots/7"), (0, 2, "/cups"),
                   (5000, 1, "/cups"), (5000, 2, "/pots/7"), (10000, 1, "/pots/7")]


def test_top_n_window_with_one_url(spark):
    d = _tables(spark, click_events=[(1, "u", "/only", 12_000)])
    got = sorted((r["window_start_ms"], r["rank"], r["url"], r["views"]) for r in topn.window_top_n(spark, d).collect())
    assert got == [(5000, 1, "/only", 1), (10000, 1, "/only", 1)]


def test_report_text(spark):
    d = _tables(spark, click_events=[(1, "u", "/a", 1000), (2, "u", "/b", 2000), (3, "v", "/a", 3000)])
    reports = {r["window_end_ms"]: r["report"] for r in topn.window_top_n_report(spark, d).collect()}
    assert reports[5000] == "====\nwindow end: 5000\nNo. 1 url: /a views: 2\nNo. 2 url: /b views: 1\n===="


def test_sessions_gap_is_inclusive(spark):
    rows = [(1, "u", "/", 0), (2, "u", "/", 5000), (3, "u", "/", 10001)]
    d = _tables(spark, click_events=rows)
    got = sorted((r["session_start_ms"], r["session_end_ms"], r["pv"])
                 for r in windowed.session_user_pv(spark, d, gap_ms=5000).collect())
    assert got == [(0, 10000, 2), (10001, 15001, 1)]


def test_sessions_on_click_log(spark, click_log):
    got = sorted((r["user_name"], r["session_start_ms"], r["session_end_ms"], r["pv"])
                 for r in windowed.session_user_pv(spark, click_log, gap_ms=2000).collect())
    assert got == [("ida", 400, 4100, 2), ("ida", 6200, 8200, 1), ("ida", 9100, 11100, 1), ("lena", 4900, 6900, 1),
                   ("lena", 12500, 14500, 1), ("omar", 1300, 3300, 1), ("omar", 5000, 7000, 1)]


def test_best_record_ties(spark):
    # Made-up cart updates of one user: quantities 3, 5, 5, 1.
    rows = [(1, "k", 3, "p"), (2, "k", 5, "q"), (3, "k", 5, "r"), (4, "k", 1, "s")]
    d = _tables(spark, cart_updates=rows)
    mx = [r["best_item_ref"] for r in sorted(rolling.rolling_max_by(spark, d).collect(), key=lambda r: r["seq"])]
    mn = [r["best_item_ref"] for r in sorted(rolling.rolling_min_by(spark, d).collect(), key=lambda r: r["seq"])]
    assert mx == ["p", "q", "q", "q"]
    assert mn == ["p", "p", "p", "s"]


def test_word_tokens(spark):
    rows = [(1, "f", 1, "a  b "), (2, "f", 2, ""), (3, "f", 3, "  "), (4, "f", 4, " a"), (5, "f", 5, "A\ta")]
    d = _tables(spark, text_lines=rows)
    got = {r["word"]: r["n"] for r in text.word_count(spark, d).collect()}
    assert got == {"a": 2, "": 3, "b": 1, "A\ta": 1}


def test_interest_tokens(spark):
    rows = [("a", None, None, 1, "x,,y,"), ("b", None, None, 1, ","), ("c", None, None, 1, ""),
            ("d", None, None, 1, None), ("e", None, None, 1, " x, x")]
    d = _tables(spark, user_profiles=rows)
    got = sorted((r["user_name"], r["pos"], r["token"]) for r in transforms.flat_map_split(spark, d).collect())
    assert got == [("a", 1, "x"), ("a", 2, ""), ("a", 3, "y"), ("c", 1, ""), ("e", 1, " x"), ("e", 2, " x")]


def test_parse_lines(spark):
    # Made-up raw lines: one good with an extra field, a short one, a bad number.
    from eventide.plans import ingest
    rows = [(1, "alpha", "u, /x, 1, extra"), (2, "alpha", "u, /x"), (3, "beta", "u, /x, abc"),
            (4, "beta", "\tu ,/y,+7\r"), (5, "beta", "u,/z,1.0"), (6, "beta", "u,/z,99999999999999999999")]
    d = _tables(spark, click_lines=rows)
    got = sorted(tuple(r) for r in ingest.parse_click_lines(spark, d).collect())
    assert got == [(1, "alpha", True, "u", "/x", 1), (2, "alpha", False, None, None, None),
                   (3, "beta", False, None, None, None), (4, "beta", True, "u", "/y", 7),
                   (5, "beta", False, None, None, None), (6, "beta", False, None, None, None)]


def test_changelog_with_null_url(spark):
    d = _tables(spark, click_events=[(1, "u", "/x", 1), (2, "u", None, 2), (3, "u", "/y", 3)])
    got = sorted((r["seq"], r["sub"], r["op"], r["cnt"]) for r in rolling.changelog_count(spark, d).collect())
    assert got == [(1, 0, "+I", 1), (3, 0, "-U", 1), (3, 1, "+U", 2)]
    counts = {r["user_name"]: r["cnt"] for r in sql.sql_group_count(spark, d).collect()}
    assert counts == {"u": 2}


def test_bot_traffic_share_flags_fast_clickers(spark):
    # Made-up clicks: "bot" clicks five times in the first hour, "person" twice.
    rows = [(i, "bot", "/", 1000 * i) for i in range(1, 6)] + [(10, "person", "/", 2000), (11, "person", "/a", 9000),
                                                                (11, "person", "/a", 9000)]
    from eventide.plans import engagement
    d = _tables(spark, click_events=rows)
    got = engagement.bot_traffic_share(spark, d, max_per_hour=3).collect()
    assert [(r["hour_start_ms"], r["views"], r["automated_views"], r["automated_users"]) for r in got] == [(0, 7, 5, 1)]
    assert abs(got[0]["automated_share"] - 5 / 7) < 1e-12


def test_session_funnel_stages_follow_order(spark):
    from eventide.plans import engagement
    catalog_rows = [("/p", "product", "P"), ("/c", "cart", "C"), ("/k", "checkout", "K")]
    # Made-up sessions: u1 goes product, cart, checkout; u2 visits the cart
    # before any product page; u3 only reads products.
    rows = [(1, "u1", "/p", 0), (2, "u1", "/c", 1000), (3, "u1", "/k", 2000),
            (4, "u2", "/c", 0), (5, "u2", "/p", 1000), (6, "u2", "/k", 2000),
            (7, "u3", "/p", 0), (8, "u3", "/p", 10_000_000)]
    d = _tables(spark, click_events=rows, page_catalog=catalog_rows)
    got = sorted((r["user_name"], r["session_start_ms"], r["clicks"], r["stage"])
                 for r in engagement.session_funnel(spark, d).collect())
    assert got == [("u1", 0, 3, 3), ("u2", 0, 3, 1), ("u3", 0, 1, 1), ("u3", 10_000_000, 1, 1)]


def test_sql_jobs_on_a_small_table(spark):
    d = _tables(spark, click_events=[(1, "noor", "/a/1", 100), (2, "noor", "/b", 250), (3, "pim", "/b", 300),
                                     (4, "noor", "/c", 90_000), (5, "pim", "/a/1", 91_000)])
    noor = sorted(tuple(r) for r in sql.sql_where(spark, d, user="noor").collect())
    assert noor == [("/a/1", "noor"), ("/b", "noor"), ("/c", "noor")]
    assert {r["user_name"]: r["cnt"] for r in sql.sql_group_count(spark, d).collect()} == {"noor": 3, "pim": 2}
    changes = sorted(rolling.changelog_count(spark, d).collect(), key=lambda r: (r["seq"], r["sub"]))
    assert [(r["op"], r["user_name"], r["cnt"]) for r in changes] == [
        ("+I", "noor", 1), ("-U", "noor", 1), ("+U", "noor", 2), ("+I", "pim", 1), ("-U", "noor", 2), ("+U", "noor", 3),
        ("-U", "pim", 1), ("+U", "pim", 2)]
    assert len(transforms.table_select(spark, d).collect()) == 5


def test_url_paths_are_lower_cased_letter_by_letter(spark):
    d = _tables(spark, click_events=[(1, "u", "/\u0391\u03a3", 1), (2, "u", "/\u0130?x", 1), (3, "u", "/Ab/", 1)])
    assert {r["path"] for r in sql.sql_udf(spark, d).collect()} == {"/\u03b1\u03c3", "/i", "/ab"}


def test_rich_map_keeps_large_times(spark):
    d = _tables(spark, click_events=[(1, "u", "/", 2**53 + 1), (2, "u", "/", None)])
    assert {r["seq"]: r["ts_ms"] for r in transforms.rich_map(spark, d).collect()} == {1: 2**53 + 1, 2: None}


def test_curated_clicks_without_a_valid_row(spark):
    from eventide.plans import ingest
    d = _tables(spark, click_events=[(1, None, "/", 1)])
    assert ingest.scan_click_events(spark, d).collect() == []


def test_strict_parsing_fails_on_a_bad_line(spark):
    from eventide.plans import ingest
    d = _tables(spark, click_lines=[(1, "alpha", "u,/x,1"), (2, "alpha", "u,/x")])
    with pytest.raises(ValueError, match="1 malformed"):
        ingest.parse_click_lines(spark, d, strict=True)
    good = _tables(spark, click_lines=[(1, "alpha", "u,/x,1")])
    assert ingest.parse_click_lines(spark, good, strict=True).count() == 1


def test_text_files_one_row_per_line(spark):
    from eventide.sources.tables import read_text_files
    folder = tempfile.mkdtemp(prefix="eventide-words-")
    with open(os.path.join(folder, "words.txt"), "w", encoding="utf-8") as fh:
        fh.write("oak tree\noak leaf\n\n old  oak\n")
    assert [r["value"] for r in read_text_files(spark, folder).collect()] == [
        "oak tree", "oak leaf", "", " old  oak"]


def test_abandoned_carts(spark):
    from eventide.plans import engagement
    # Made-up carts: "u" buys item 1 between two updates; "v" took everything out again.
    cart = [(1, "u", 2, "sku-1"), (5, "u", 3, "sku-1"), (5, "u", 3, "sku-1"), (2, "u", 1, "sku-2"), (3, "v", 2, "sku-1"), (4, "v", -2, "sku-1")]
    buys = [(1, 3, "u", "/p/1-cup", 10, 500, "EUR"), (2, 9, "u", "/p/2-pot", 10, -500, "EUR"), (3, 9, "u", "/p/x", 10, 1, "EUR")]
    d = _tables(spark, cart_updates=cart, purchase_events=buys)
    assert sorted(tuple(r) for r in engagement.abandoned_carts(spark, d).collect()) == [
        ("u", "sku-1", 3, 5, 3), ("u", "sku-2", 1, 2, None)]
