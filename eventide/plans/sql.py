"""Jobs written as SQL text over named views of the click tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import catalog, clicks


def _views(spark: SparkSession, data_dir: str, with_catalog: bool = False) -> None:
    clicks(spark, data_dir).createOrReplaceTempView("clicks")
    if with_catalog:
        catalog(spark, data_dir).createOrReplaceTempView("pages")


def sql_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three click fields selected through SQL text."""
    _views(spark, data_dir)
    return spark.sql("SELECT user_name, url, ts_ms FROM clicks")


def sql_where(spark: SparkSession, data_dir: str, user: str = "kolt_runner") -> DataFrame:
    """One user's visited urls; the user is a bound parameter."""
    _views(spark, data_dir)
    return spark.sql("SELECT url, user_name FROM clicks WHERE user_name = :user", args={"user": user})


def sql_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of non-null urls per user (null users form one group)."""
    _views(spark, data_dir)
    return spark.sql("SELECT user_name, COUNT(url) AS cnt FROM clicks GROUP BY user_name")


def sql_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per url in 10 s windows sliding every 5 s, written in SQL with
    the built-in ``window`` grouping function."""
    _views(spark, data_dir)
    return spark.sql("""
        SELECT url, count(*) AS views,
               unix_millis(w.start) AS window_start_ms, unix_millis(w.end) AS window_end_ms
        FROM (SELECT url, window(timestamp_millis(ts_ms), '10 seconds', '5 seconds') AS w
              FROM clicks WHERE url IS NOT NULL AND ts_ms IS NOT NULL)
        GROUP BY url, w
    """)


def sql_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users per page category (inner join on exact url)."""
    _views(spark, data_dir, with_catalog=True)
    return spark.sql("""
        SELECT p.category, count(*) AS views, count(DISTINCT c.user_name) AS users
        FROM clicks c JOIN pages p ON c.url = p.url
        GROUP BY p.category
    """)


def sql_builtin_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: upper-cased name, click count and longest url in code points."""
    _views(spark, data_dir)
    return spark.sql("""
        SELECT user_name, upper(user_name) AS user_upper, count(*) AS clicks,
               max(char_length(url)) AS max_url_chars
        FROM clicks WHERE user_name IS NOT NULL GROUP BY user_name
    """)


# The url path: text before the first '?', lower-cased, one trailing '/'
# removed unless the path is just '/'.  Each character is lower-cased on its own; the two
# that Java maps by context or to two characters are spelled out.
URL_PATH_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION url_path(u STRING) RETURNS STRING
RETURN regexp_replace(lower(translate(split_part(u, '?', 1), 'İΣ', 'iσ')), '(?s)(?<=.)/\\z', '')
"""


def register_url_path(spark: SparkSession) -> None:
    """Register ``url_path`` for SQL.  It is a SQL function, so Catalyst
    inlines it and it runs as generated JVM code, not in Python."""
    spark.sql(URL_PATH_FUNCTION)


def sql_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per normalised url path, through a registered function."""
    _views(spark, data_dir)
    register_url_path(spark)
    return spark.sql("""
        SELECT url_path(url) AS path, count(*) AS views
        FROM clicks WHERE url IS NOT NULL GROUP BY url_path(url)
    """)


SQL_SELECT_SQL = "SELECT user_name, url, ts_ms FROM click_events"
SQL_WHERE_SQL = "SELECT url, user_name FROM click_events WHERE user_name = 'kolt_runner'"
SQL_GROUP_COUNT_SQL = "SELECT user_name, count(url) AS cnt FROM click_events GROUP BY user_name"
SQL_WINDOW_AGG_SQL = """
WITH r AS (
  SELECT url, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s
  FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
a AS (SELECT url, s AS ws FROM r UNION ALL SELECT url, s - 5000 FROM r)
SELECT url, count(*) AS views, ws AS window_start_ms, ws + 10000 AS window_end_ms
FROM a GROUP BY url, ws
"""
SQL_JOIN_SQL = """
SELECT p.category, count(*) AS views, count(DISTINCT c.user_name) AS users
FROM click_events c JOIN page_catalog p ON c.url = p.url GROUP BY p.category
"""
SQL_UDF_SQL = """
WITH p AS (SELECT lower(split_part(url, '?', 1)) AS b FROM click_events WHERE url IS NOT NULL)
SELECT CASE WHEN b <> '/' AND suffix(b, '/') THEN left(b, length(b) - 1) ELSE b END AS path, count(*) AS views
FROM p GROUP BY 1
"""
# DuckDB's upper() maps case one character at a time, so the full mapping of
# 'ß' to 'SS' (the one such character in user names) is spelled out here.
SQL_BUILTIN_FUNCTIONS_SQL = """
SELECT user_name, replace(upper(user_name), 'ß', 'SS') AS user_upper, count(*) AS clicks,
       CAST(max(length(url)) AS INTEGER) AS max_url_chars
FROM click_events WHERE user_name IS NOT NULL GROUP BY user_name
"""


def register_url_path_vectorized(spark: SparkSession, name: str = "url_path_vec") -> None:
    """Register the same url-path function as a vectorised pandas UDF (Arrow
    batches), for logic SQL expressions cannot state."""
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def url_path_vec(u):
        path = u.str.split("?", n=1).str[0].str.translate({ord("İ"): "i", ord("Σ"): "σ"}).str.lower()
        trimmed = path.str.replace(r"(?s)(?<=.)/\Z", "", regex=True)
        return trimmed.where(u.notna(), None)

    # Series -> Series hints select the scalar pandas UDF form; this module
    # postpones annotations, so they are set as real types here.
    url_path_vec.__annotations__ = {"u": pd.Series, "return": pd.Series}
    spark.udf.register(name, pandas_udf(url_path_vec, "string"))
