"""How visitors move through the site: page transitions and related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import window_start
from eventide.operators.joins import join_dimension
from eventide.operators.prefix import Agg, running
from eventide.operators.windows import session_buckets
from eventide.sources.tables import catalog, clicks

SESSION_GAP = 1_800_000


def page_flow(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP) -> DataFrame:
    """How often each page leads to each other page, where sessions start (no
    ``from_page``) and where they end (no ``to_page``).

    A page is the url before its first ``?``.  Each click looks back at the user's
    previous one.  A page is left as often as it is reached, so the ends of sessions
    follow from the counted moves and need no look ahead.
    """
    c = (clicks(spark, data_dir).where("user_name is not null and url is not null and ts_ms is not null")
         .select("seq", "user_name", "ts_ms", F.substring_index("url", "?", 1).alias("page")))
    c = running(c, ["user_name"], ["ts_ms", "seq"],
                [Agg("_before", "max", F.struct("ts_ms", "seq", "page"), inclusive=False)], distinct_on="seq")
    came_from = F.when(F.col("ts_ms") - F.col("_before.ts_ms") <= gap_ms, F.col("_before.page"))
    moves = c.groupBy(came_from.alias("from_page"), F.col("page").alias("to_page")).agg(F.count(F.lit(1)).alias("moves"))

    def entry(from_page: str, to_page: str | None, moves: str):
        to = F.lit(None).cast("string") if to_page is None else F.col(to_page)
        return F.struct(F.col(from_page).alias("from_page"), to.alias("to_page"), F.expr(moves).alias("moves"))

    counted = F.array(entry("from_page", "to_page", "moves"), entry("to_page", None, "moves"), entry("from_page", None, "-moves"))
    flow = (moves.select(F.inline(counted)).where("from_page is not null or to_page is not null")
            .groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves")).where("moves > 0"))
    return flow.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def related_products(spark: SparkSession, data_dir: str, n: int = 10, gap_ms: int = SESSION_GAP, block: int = 200) -> DataFrame:
    """The ``n`` products most often viewed in the same session as each product.

    A session is reduced to its set of catalog products, and equal sets are counted
    before they are paired.  A set has no more members than the catalog has products,
    however long the session.  Sets of more than ``block`` products, such as a crawler's,
    are spread over tasks before they are paired.
    """
    c = (clicks(spark, data_dir).where("user_name is not null and ts_ms is not null")
         .select("user_name", "ts_ms", F.substring_index("url", "?", 1).alias("url")))
    products = catalog(spark, data_dir).where("category = 'product'").select("url")
    viewed = (join_dimension(c, products, "url", "inner")
              .select("user_name", "url", window_start("ts_ms", gap_ms).alias("_sb")).distinct())
    spans = session_buckets(c, "user_name", "ts_ms", gap_ms).select("user_name", "_sb", "session_start_ms")
    sets = (viewed.join(spans, ["user_name", "_sb"]).groupBy("user_name", "session_start_ms")
            .agg(F.array_sort(F.collect_set("url")).alias("products"))
            .groupBy("products").agg(F.count(F.lit(1)).alias("sessions")))
    # A set's pairs are made by as many tasks as it has blocks of products.  Both products of a
    # pair have the same sessions, so each pair is counted once and then read both ways.
    blocks = sets.select("*", F.explode(F.expr(f"sequence(0, (size(products) - 1) div {block})")).alias("block")).repartition("products", "block")
    once = (blocks.select("sessions", "products", "block", F.posexplode(F.slice("products", F.col("block") * block + 1, block)).alias("at", "url"))
            .select("sessions", "url", F.explode(F.slice("products", F.col("block") * block + F.col("at") + 1, F.size("products"))).alias("related_url"))
            .groupBy("url", "related_url").agg(F.sum("sessions").alias("shared_sessions")))
    there, back = F.struct("url", "related_url", "shared_sessions"), F.struct(F.col("related_url").alias("url"), F.col("url").alias("related_url"), "shared_sessions")
    pairs = once.select(F.inline(F.when(F.col("url") == F.col("related_url"), F.array(there)).otherwise(F.array(there, back))))
    # Paired with itself, a product has all of its sessions.
    of_url = Window.partitionBy("url")
    own = F.max(F.when(F.col("url") == F.col("related_url"), F.col("shared_sessions"))).over(of_url)
    rank = F.row_number().over(of_url.orderBy(F.desc("shared_sessions"), "related_url"))
    return (pairs.withColumn("_own", own).where("url <> related_url").withColumn("rank", rank).where(F.col("rank") <= n)
            .select("url", "rank", "related_url", "shared_sessions", (F.col("shared_sessions") / F.col("_own")).alias("confidence")))


PAGE_FLOW_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, split_part(url, '?', 1) AS page, ts_ms FROM click_events
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT page, lag(page) OVER w AS before, ts_ms - lag(ts_ms) OVER w AS waited, lead(ts_ms) OVER w - ts_ms AS waits
      FROM d WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
m AS (SELECT CASE WHEN waited <= 1800000 THEN before END AS from_page, page AS to_page FROM o
      UNION ALL SELECT page, NULL FROM o WHERE waits IS NULL OR waits > 1800000)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM m GROUP BY from_page, to_page
"""

RELATED_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT user_name, split_part(url, '?', 1) AS url, ts_ms FROM click_events
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS waited FROM d),
s AS (SELECT *, sum(CASE WHEN waited IS NULL OR waited > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts_ms) AS sid FROM o),
v AS (SELECT DISTINCT user_name, sid, url FROM s WHERE url IN (SELECT url FROM page_catalog WHERE category = 'product')),
n AS (SELECT url, count(*) AS sessions FROM v GROUP BY url),
p AS (SELECT a.url, b.url AS related_url, count(*) AS shared_sessions
      FROM v a JOIN v b ON a.user_name = b.user_name AND a.sid = b.sid AND a.url <> b.url GROUP BY a.url, b.url)
SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY shared_sessions DESC, related_url) AS INTEGER) AS rank,
       related_url, shared_sessions, shared_sessions / sessions AS confidence
FROM p JOIN n USING (url) QUALIFY rank <= 10
"""
