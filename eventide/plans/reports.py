"""Reports: heavy-hitter urls in bounded memory, hourly traffic per category,
search terms, and revenue with subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import decode_form_value, lower_each, utc_day, window_start
from eventide.operators.joins import join_dimension
from eventide.operators.ranking import top_n
from eventide.runtime import read_written, run_folder, write_once
from eventide.sources.tables import catalog, clicks, profiles, purchases

HOUR = 3_600_000

# Items tracked by the frequent-items sketch.  Its count error is at most
# about 3.5 / MAX_TRACKED of the rows (0.035 %), well inside the 0.1 % the
# report allows, and each task's sketch stays this size however many
# distinct urls there are.
MAX_TRACKED = 10_000


def heavy_hitters(values: DataFrame, col: str, share: float = 0.01, max_tracked: int = MAX_TRACKED) -> DataFrame:
    """Values holding at least ``share`` of the non-null rows, with sketch
    counts.  One global aggregate of mergeable frequent-items sketches; the
    number of reported values is at most 1 / share, so ``k`` is bounded."""
    k = min(int(2 / share) + 1, max_tracked)
    v = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    summary = v.agg(F.count(F.lit(1)).alias("n"),
                    F.expr(f"approx_top_k(v, {k}, {max_tracked})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") >= F.col("n") * F.lit(share)).select(
        F.col("t.item").alias(col), F.col("t.count").cast("long").alias("views_approx"))


def approx_heavy_hitter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls with at least 1 % of all views (replays count), approximate counts."""
    return heavy_hitters(clicks(spark, data_dir), "url")


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and page category (null for unknown urls): views, distinct
    users and the most viewed url, from deduplicated clicks."""
    c = clicks(spark, data_dir).filter(F.col("ts_ms").isNotNull()).dropDuplicates(["seq"])
    c = join_dimension(c.select("user_name", "url", "ts_ms"), catalog(spark, data_dir).select("url", "category"),
                       "url", "left")
    c = c.withColumn("hour_start_ms", window_start("ts_ms", HOUR))
    totals = c.groupBy("hour_start_ms", "category").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_name").alias("users"))
    per_url = (c.filter(F.col("url").isNotNull())
                .groupBy("hour_start_ms", "category", "url").agg(F.count(F.lit(1)).alias("top_views")))
    best = top_n(per_url, ["hour_start_ms", "category"], "top_views", "url", 1, rank_col="_r").select(
        F.col("hour_start_ms").alias("_h"), F.col("category").alias("_c"), F.col("url").alias("top_url"),
        "top_views")
    cond = (totals["hour_start_ms"] == best["_h"]) & totals["category"].eqNullSafe(best["_c"])
    return totals.join(best, cond, "left").select("hour_start_ms", "category", "views", "users", "top_url",
                                                  "top_views")


def hourly_url_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hourly report partitioned by day and return it."""
    out = hourly_report(spark, data_dir).withColumn("day", utc_day("hour_start_ms"))
    target = out_dir or run_folder(spark, "hourly_url_report")
    write_once(out, target, ["day"])
    return read_written(spark, target, out.schema).drop("day")


SEARCH_PAGE = "/search?q="


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and search term: searches with the term and their distinct users.

    Terms are the decoded, lower-cased words of the query; a search counts once for a
    term, and one that can't be decoded is left out.  Users are counted per term first,
    so a frequent term is spread over its users.
    """
    searches = (clicks(spark, data_dir).where(F.col("url").startswith(SEARCH_PAGE) & F.col("ts_ms").isNotNull())
                .dropDuplicates(["seq"]))
    query = decode_form_value(F.substring_index(F.substring("url", len(SEARCH_PAGE) + 1, 2**31 - 1), "&", 1))
    terms = F.array_distinct(F.split(lower_each(query), " "))
    rows = searches.select(utc_day("ts_ms").alias("day"), "user_name", F.explode(terms).alias("term")).where("term <> ''")
    per_user = rows.groupBy("day", "term", "user_name").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "term").agg(F.sum("n").alias("searches"), F.count("user_name").alias("users"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, refunds, net revenue and buyers per currency, for every combination
    of day, country and segment and all subtotals over them.

    ``all_days``, ``all_countries`` and ``all_segments`` mark subtotals; a null without
    the mark is an unknown value.  Purchases are summed per user before the eight
    levels of totals multiply the rows.
    """
    sold = (purchases(spark, data_dir).dropDuplicates(["purchase_id"])
            .select("user_name", "currency", "amount_cents", utc_day("ts_ms").alias("day")))
    sold = join_dimension(sold, profiles(spark, data_dir).select("user_name", "country", "segment"), "user_name", "left")
    amount, total_over = F.col("amount_cents"), {"day": "all_days", "country": "all_countries", "segment": "all_segments"}
    per_user = sold.groupBy("currency", *total_over, "user_name").agg(
        F.count_if(amount >= 0).alias("purchases"), F.count_if(amount < 0).alias("refunds"), F.sum(amount).alias("net_cents"))
    levels = [["currency", *kept] for size in range(4) for kept in combinations(total_over, size)]
    return per_user.groupingSets(levels, "currency", *total_over).agg(
        *[(F.grouping(column) == 1).alias(mark) for column, mark in total_over.items()],
        *[F.sum(c).alias(c) for c in ("purchases", "refunds", "net_cents")], F.count_distinct("user_name").alias("buyers"))


SEARCH_TERM_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events
           WHERE starts_with(url, '/search?q=') AND ts_ms IS NOT NULL),
q AS (SELECT seq, user_name, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, split_part(url[11:], '&', 1) AS raw FROM d),
t AS (SELECT DISTINCT seq, user_name, day, unnest(string_split(lower(TRY(url_decode(replace(raw, '+', ' ')))), ' ')) AS term
      FROM q WHERE NOT regexp_matches(raw, '%($|[^0-9A-Fa-f]|[0-9A-Fa-f]($|[^0-9A-Fa-f]))'))
SELECT day, term, count(*) AS searches, count(DISTINCT user_name) AS users FROM t WHERE term <> '' GROUP BY day, term
"""

REVENUE_CUBE_SQL = """
WITH p AS (
  SELECT DISTINCT e.purchase_id, e.user_name, e.currency, e.amount_cents, u.country, u.segment,
         CAST(make_timestamp(e.ts_ms * 1000) AS DATE) AS day
  FROM purchase_events e LEFT JOIN user_profiles u ON e.user_name = u.user_name)
SELECT currency, day, country, segment, grouping(day) = 1 AS all_days, grouping(country) = 1 AS all_countries,
       grouping(segment) = 1 AS all_segments, count(*) FILTER (WHERE amount_cents >= 0) AS purchases,
       count(*) FILTER (WHERE amount_cents < 0) AS refunds, CAST(sum(amount_cents) AS BIGINT) AS net_cents,
       count(DISTINCT user_name) AS buyers
FROM p GROUP BY currency, CUBE (day, country, segment)
"""

HOURLY_URL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events WHERE ts_ms IS NOT NULL),
c AS (
  SELECT d.user_name, d.url, d.ts_ms - ((d.ts_ms % 3600000) + 3600000) % 3600000 AS h, g.category
  FROM d LEFT JOIN page_catalog g ON d.url = g.url),
t AS (SELECT h, category, count(*) AS views, count(DISTINCT user_name) AS users FROM c GROUP BY h, category),
u AS (
  SELECT h, category, url, count(*) AS top_views FROM c WHERE url IS NOT NULL GROUP BY h, category, url
  QUALIFY row_number() OVER (PARTITION BY h, category ORDER BY count(*) DESC, url) = 1)
SELECT t.h AS hour_start_ms, t.category, t.views, t.users, u.url AS top_url, u.top_views
FROM t LEFT JOIN u ON t.h = u.h AND t.category IS NOT DISTINCT FROM u.category
"""
