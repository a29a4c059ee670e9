from eventide.plans import topn
from tests.conftest import assert_same_rows


def test_window_top_n_matches_sql(spark, sf001):
    assert_same_rows(topn.window_top_n(spark, sf001), topn.WINDOW_TOP_N_SQL, sf001)


def test_window_top_n_report_matches_sql(spark, sf001):
    assert_same_rows(topn.window_top_n_report(spark, sf001), topn.WINDOW_TOP_N_REPORT_SQL, sf001)


def test_ranked_url_views_matches_sql(spark, sf001):
    assert_same_rows(topn.ranked_url_views(spark, sf001), topn.RANKED_URL_VIEWS_SQL, sf001)
