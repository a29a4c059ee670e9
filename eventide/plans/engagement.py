"""Engagement metrics built on sessions: bounce rate and time on page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import utc_day
from eventide.operators.prefix import Agg, running
from eventide.operators.windows import sessions
from eventide.sources.tables import clicks

SESSION_GAP = 1_800_000


def _clicks_once(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies are identical, so filtering before dropping them is equivalent
    # and keeps incomplete rows out of the shuffle.
    return (clicks(spark, data_dir).filter(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
            .dropDuplicates(["seq"]))


def session_bounce_rate(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Per UTC day (of the session start): sessions, sessions with a single
    click (bounces) and their share."""
    s = sessions(_clicks_once(spark, data_dir).select("user_name", "ts_ms"), "user_name", "ts_ms", gap_ms)
    day = s.groupBy(utc_day("session_start_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("pv") == 1).alias("bounced"))
    return day.select("day", "sessions", "bounced", (F.col("bounced") / F.col("sessions")).alias("bounce_rate"))


def page_dwell_time(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Per url: clicks followed by another click of the same user within the
    session gap, and the average and longest time until that next click.

    Each click looks back at the user's previous click (time order, then
    seq) with the bucketed running maximum, and credits the gap to the
    previous click's url.
    """
    c = (clicks(spark, data_dir).filter(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
         .select("seq", "user_name", "url", "ts_ms"))
    prev = F.struct(F.col("ts_ms"), F.col("seq"), F.col("url"))
    c = running(c, ["user_name"], ["ts_ms", "seq"], [Agg("_prev", "max", prev, inclusive=False)],
                distinct_on="seq")
    gaps = c.select(F.col("_prev.url").alias("url"), (F.col("ts_ms") - F.col("_prev.ts_ms")).alias("dwell_ms"))
    gaps = gaps.filter(F.col("url").isNotNull() & (F.col("dwell_ms") <= gap_ms))
    return gaps.groupBy("url").agg(F.count(F.lit(1)).alias("timed_views"),
                                   F.avg("dwell_ms").alias("avg_dwell_ms"),
                                   F.max("dwell_ms").alias("max_dwell_ms"))


SESSION_BOUNCE_RATE_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
g AS (SELECT user_name, sid, min(ts_ms) AS start_ms, count(*) AS pv FROM s GROUP BY user_name, sid)
SELECT CAST(make_timestamp(start_ms * 1000) AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE pv = 1) AS bounced, count(*) FILTER (WHERE pv = 1) / count(*) AS bounce_rate
FROM g GROUP BY 1
"""

PAGE_DWELL_TIME_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT lag(url) OVER w AS url, ts_ms - lag(ts_ms) OVER w AS dwell_ms,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT url, count(*) AS timed_views, avg(dwell_ms) AS avg_dwell_ms, max(dwell_ms) AS max_dwell_ms
FROM o WHERE rn > 1 AND url IS NOT NULL AND dwell_ms <= 1800000 GROUP BY url
"""


def bot_traffic_share(spark: SparkSession, data_dir: str, max_per_hour: int = 360) -> DataFrame:
    """Per UTC hour: views, views from users clicking more than
    ``max_per_hour`` times in that hour (one click every 10 s on average, far
    beyond a person browsing), and their share.  Copies of a message count
    once; clicks without user or time are left out."""
    from eventide.functions.columns import window_start

    c = _clicks_once(spark, data_dir).select("user_name", window_start("ts_ms", 3_600_000).alias("hour_start_ms"))
    per_user = c.groupBy("hour_start_ms", "user_name").agg(F.count(F.lit(1)).alias("n"))
    hourly = per_user.groupBy("hour_start_ms").agg(
        F.sum("n").alias("views"),
        F.coalesce(F.sum(F.when(F.col("n") > max_per_hour, F.col("n"))), F.lit(0)).alias("automated_views"),
        F.count_if(F.col("n") > max_per_hour).alias("automated_users"))
    return hourly.select("hour_start_ms", "views", "automated_views", "automated_users",
                         (F.col("automated_views") / F.col("views")).alias("automated_share"))


def session_funnel(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Per session (30-minute gap): how far the user got through the shop
    funnel, in order: 1 after a product page, 2 after a cart page following
    it, 3 after a checkout page following that (0 otherwise).

    Session starts come from the gap-bucket summaries.  Stage 3 needs a cart page between
    the session's first product page and its last checkout page, so grouped extremes and
    one look at the cart pages tell the stage, and no session has to fit in one task.
    """
    from eventide.operators.joins import join_dimension
    from eventide.operators.windows import with_session_start
    from eventide.sources.tables import catalog

    raw = clicks(spark, data_dir).where("user_name is not null and ts_ms is not null")
    paged = join_dimension(raw, catalog(spark, data_dir).select("url", "category"), "url", "left").select("seq", "user_name", "ts_ms", "category")
    key, at = ["user_name", "session_start_ms"], F.struct("ts_ms", "seq")

    def in_sessions(rows: DataFrame) -> DataFrame:
        return with_session_start(rows, "user_name", "ts_ms", gap_ms, among=raw.select("user_name", "ts_ms"))

    def of(category: str):
        return F.when(F.col("category") == category, at)

    ends = in_sessions(paged.dropDuplicates(["seq"])).groupBy(*key).agg(
        F.count(F.lit(1)).alias("clicks"), F.min(of("product")).alias("_product"), F.max(of("cart")).alias("_cart"), F.max(of("checkout")).alias("_checkout"))
    through = (in_sessions(paged.where("category = 'cart'")).join(ends.where("_product < _checkout"), key)
               .where((at > F.col("_product")) & (at < F.col("_checkout"))).select(*key).distinct().withColumn("_through", F.lit(True)))
    stage = F.when(F.col("_through"), 3).when(F.col("_cart") > F.col("_product"), 2).when(F.col("_product").isNotNull(), 1).otherwise(0)
    return ends.join(through, key, "left").select(*key, "clicks", stage.alias("stage"))


BOT_TRAFFIC_SHARE_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
u AS (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS h, user_name, count(*) AS n FROM d GROUP BY 1, 2)
SELECT h AS hour_start_ms, CAST(sum(n) AS BIGINT) AS views,
       CAST(coalesce(sum(n) FILTER (WHERE n > 360), 0) AS BIGINT) AS automated_views,
       count(*) FILTER (WHERE n > 360) AS automated_users,
       coalesce(sum(n) FILTER (WHERE n > 360), 0) / sum(n) AS automated_share
FROM u GROUP BY h
"""

SESSION_FUNNEL_SQL = """
WITH d AS (
  SELECT DISTINCT c.seq, c.user_name, c.url, c.ts_ms, g.category
  FROM click_events c LEFT JOIN page_catalog g ON c.url = g.url
  WHERE c.user_name IS NOT NULL AND c.ts_ms IS NOT NULL),
o AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
x AS (SELECT *, min(ts_ms) OVER (PARTITION BY user_name, sid) AS session_start_ms FROM s),
p AS (SELECT user_name, session_start_ms, count(*) AS clicks,
             min(CASE WHEN category = 'product' THEN (ts_ms, seq) END) AS fp FROM x GROUP BY 1, 2),
c AS (SELECT p.user_name, p.session_start_ms,
             min(CASE WHEN x.category = 'cart' AND (x.ts_ms, x.seq) > p.fp THEN (x.ts_ms, x.seq) END) AS fc
      FROM p JOIN x USING (user_name, session_start_ms) GROUP BY 1, 2),
k AS (SELECT c.user_name, c.session_start_ms,
             min(CASE WHEN x.category = 'checkout' AND (x.ts_ms, x.seq) > c.fc THEN (x.ts_ms, x.seq) END) AS fk
      FROM c JOIN x USING (user_name, session_start_ms) GROUP BY 1, 2)
SELECT p.user_name, p.session_start_ms, p.clicks,
       CAST(CASE WHEN k.fk IS NOT NULL THEN 3 WHEN c.fc IS NOT NULL THEN 2 WHEN p.fp IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS stage
FROM p JOIN c USING (user_name, session_start_ms) JOIN k USING (user_name, session_start_ms)
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in a user's cart that were not bought by the end of the input, per item.

    A purchase of a product page ``/p/N-...`` buys item ``sku-N`` and empties the cart
    of it, so only cart updates that arrived after the last such purchase count.
    Refunds buy nothing; copies of a cart update count once."""
    from eventide.sources.tables import carts, purchases

    number = F.regexp_extract("url", "^/p/([0-9]+)-", 1)
    bought = (purchases(spark, data_dir).where((F.col("amount_cents") >= 0) & (number != ""))
              .groupBy("user_name", F.concat(F.lit("sku-"), number).alias("item_ref")).agg(F.max("seq").alias("last_purchase_seq")))
    updates = carts(spark, data_dir).where("user_name is not null and quantity is not null").dropDuplicates(["seq"])
    after = updates.join(bought, ["user_name", "item_ref"], "left").where("last_purchase_seq is null or seq > last_purchase_seq")
    return (after.groupBy("user_name", "item_ref")
            .agg(F.sum("quantity").alias("open_quantity"), F.max("seq").alias("last_update_seq"), F.max("last_purchase_seq").alias("last_purchase_seq"))
            .where("open_quantity > 0"))


ABANDONED_CARTS_SQL = """
WITH b AS (
  SELECT user_name, 'sku-' || regexp_extract(url, '^/p/([0-9]+)-', 1) AS item_ref, max(seq) AS last_purchase_seq
  FROM purchase_events WHERE amount_cents >= 0 AND regexp_matches(url, '^/p/[0-9]+-') GROUP BY ALL),
u AS (SELECT DISTINCT seq, user_name, quantity, item_ref FROM cart_updates WHERE user_name IS NOT NULL AND quantity IS NOT NULL)
SELECT u.user_name, u.item_ref, CAST(sum(quantity) AS BIGINT) AS open_quantity, max(seq) AS last_update_seq,
       max(last_purchase_seq) AS last_purchase_seq
FROM u LEFT JOIN b USING (user_name, item_ref) WHERE last_purchase_seq IS NULL OR seq > last_purchase_seq
GROUP BY ALL HAVING sum(quantity) > 0
"""
