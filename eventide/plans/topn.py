"""Most-viewed urls per sliding window, the text report, and the full ranked
buffer a keyed timer would release.  The flagship job is :func:`window_top_n`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n, top_n_report
from eventide.operators.windows import sliding_count
from eventide.sources.tables import clicks

SIZE_MS = 10_000
SLIDE_MS = 5_000
TOP = 2


def url_views_sliding(click_df: DataFrame, size_ms: int = SIZE_MS,
                      slide_ms: int = SLIDE_MS) -> DataFrame:
    """Views per url per sliding window; rows without url or time are skipped."""
    valid = click_df.select("url", "ts_ms").filter(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    return sliding_count(valid, ["url"], "ts_ms", size_ms, slide_ms, "views")


def top_urls(click_df: DataFrame, n: int | None = TOP, ascending: bool = False,
             size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    ranked = top_n(url_views_sliding(click_df, size_ms, slide_ms), ["window_start_ms"],
                   "views", "url", n, ascending=ascending)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "url", "views")


def window_top_n(spark: SparkSession, data_dir: str, n: int = TOP,
                 ascending: bool = False) -> DataFrame:
    """The ``n`` most viewed urls in each 10 s window sliding every 5 s
    (``ascending=True``: the least viewed), ties broken by url."""
    return top_urls(clicks(spark, data_dir), n, ascending)


def window_top_n_report(spark: SparkSession, data_dir: str, n: int = TOP) -> DataFrame:
    """One text block per sliding window listing its top urls."""
    ranked = top_urls(clicks(spark, data_dir), n)
    return top_n_report(ranked, "window_end_ms", also_group_by=["window_start_ms"]).select(
        "window_end_ms", "report")


def ranked_url_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every url's count per sliding window, ranked (batch form).  The
    streaming form, which buffers counts per window and releases them on an
    event-time timer, is :func:`eventide.streaming.jobs.ranked_window_buffer`.
    """
    ranked = top_urls(clicks(spark, data_dir), None)
    return ranked.select("window_end_ms", "url", "views", "rank")


_SLIDING_COUNTS_CTE = """
WITH rows_ AS (
  SELECT url, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s
  FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL
), assigned AS (
  SELECT url, s AS window_start_ms FROM rows_
  UNION ALL
  SELECT url, s - 5000 AS window_start_ms FROM rows_
), counted AS (
  SELECT window_start_ms, url, count(*) AS views FROM assigned GROUP BY window_start_ms, url
)
"""

WINDOW_TOP_N_SQL = _SLIDING_COUNTS_CTE + """
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY views DESC, url) AS INTEGER) AS "rank",
       url, views
FROM counted
QUALIFY "rank" <= 2
"""

RANKED_URL_VIEWS_SQL = _SLIDING_COUNTS_CTE + """
SELECT window_start_ms + 10000 AS window_end_ms, url, views,
       CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY views DESC, url) AS INTEGER) AS "rank"
FROM counted
"""

WINDOW_TOP_N_REPORT_SQL = _SLIDING_COUNTS_CTE + """
, ranked AS (
  SELECT window_start_ms + 10000 AS window_end_ms, url, views,
         row_number() OVER (PARTITION BY window_start_ms ORDER BY views DESC, url) AS rk
  FROM counted QUALIFY rk <= 2
)
SELECT window_end_ms,
       '====' || chr(10) || 'window end: ' || CAST(window_end_ms AS VARCHAR) || chr(10)
       || string_agg('No. ' || CAST(rk AS VARCHAR) || ' url: ' || url || ' views: ' || CAST(views AS VARCHAR),
                     chr(10) ORDER BY rk)
       || chr(10) || '====' AS report
FROM ranked GROUP BY window_end_ms
"""
