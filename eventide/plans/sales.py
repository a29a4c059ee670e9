"""What sells: products from view to purchase, and the campaigns that bring buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import MS_PER_DAY
from eventide.operators.joins import join_dimension
from eventide.operators.windows import sessions
from eventide.sources.tables import carts, catalog, clicks, purchases


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product of the catalog with its views, cart units, purchases, refunds, the users
    behind them, and the share of viewers who bought it.

    Clicks and purchases of ``/p/12-name?...`` and cart updates of ``sku-12`` belong to the
    product ``/p/12-name``.  All three are added up per product and user first, so that a
    popular product is spread over its users and no user is counted twice.
    """
    products = catalog(spark, data_dir).where("category = 'product'").select("url")
    number = F.regexp_extract("url", "^/p/([0-9]+)-", 1)
    items = products.where(number != "").select("url", F.concat(F.lit("sku-"), number).alias("item_ref"))
    page = F.substring_index("url", "?", 1).alias("url")

    viewed = join_dimension(clicks(spark, data_dir).select("seq", "user_name", page), products, "url", "inner").dropDuplicates(["seq"])
    # Products may share a number; an update then belongs to each of them.
    carted = join_dimension(carts(spark, data_dir).select("seq", "user_name", "quantity", "item_ref"), items, "item_ref", "inner").dropDuplicates(["seq", "url"])
    sold = join_dimension(purchases(spark, data_dir).select("purchase_id", "user_name", "amount_cents", page), products, "url", "inner").dropDuplicates(["purchase_id"])

    measures = {"views": "0", "cart_units": "0", "carted": "0", "purchases": "0", "refunds": "0"}

    def facts(rows: DataFrame, **given: str) -> DataFrame:
        return rows.selectExpr("url", "user_name", *(f"cast({e} as long) as {name}" for name, e in (measures | given).items()))

    both = (facts(viewed, views="1").unionByName(facts(carted, cart_units="coalesce(quantity, 0)", carted="coalesce(quantity > 0, false)"))
            .unionByName(facts(sold, purchases="amount_cents >= 0", refunds="amount_cents < 0")))
    per_user = both.groupBy("url", "user_name").agg(*(F.sum(m).alias(m) for m in measures))

    def users(condition: str) -> Column:
        return F.count_if(F.expr(f"user_name is not null and {condition}"))

    totals = per_user.groupBy("url").agg(
        *(F.sum(m).alias(m) for m in measures if m != "carted"), users("views > 0").alias("viewers"), users("carted > 0").alias("carters"),
        users("purchases > 0").alias("buyers"), users("views > 0 and purchases > 0").alias("converted"))
    counts = ["views", "viewers", "cart_units", "carters", "purchases", "refunds", "buyers"]
    return products.join(totals, "url", "left").select(
        "url", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.expr("if(viewers > 0, converted / viewers, null)").alias("conversion"))


def campaign(url: str) -> Column:
    """The value of the first ``ref`` in a url's query, undecoded; null if it's missing or empty."""
    query = F.expr(f"if(contains({url}, '?'), substr({url}, instr({url}, '?') + 1), null)")
    return F.nullif(F.regexp_extract(F.concat(F.lit("&"), query), "&ref=([^&]*)", 1), F.lit(""))


def campaign_revenue(spark: SparkSession, data_dir: str, within_ms: int = MS_PER_DAY) -> DataFrame:
    """Purchases and revenue of each campaign, by currency.  A purchase's amount is shared
    equally among the campaigns that the user followed in the day before; without any it
    goes to the null campaign.  Refunds are left out.

    A campaign earns from a user for a day after each click.  Such days are merged where
    they overlap, which gives few spans however often a user clicks, so a purchase meets
    each campaign once and never the clicks themselves.
    """
    followed = (clicks(spark, data_dir).select("user_name", "ts_ms", campaign("url").alias("campaign")).dropna()
                .select(F.struct("user_name", "campaign").alias("by"), "ts_ms"))
    days = F.expr(f"sequence(floor(session_start_ms / {within_ms}), floor(session_end_ms / {within_ms}))")
    spans = sessions(followed, "by", "ts_ms", within_ms).select("by.*", "session_start_ms", "session_end_ms", F.explode(days).alias("day"))
    sold = (purchases(spark, data_dir).where("amount_cents >= 0").dropDuplicates(["purchase_id"])
            .select("purchase_id", "user_name", "ts_ms", "currency", "amount_cents", F.expr(f"floor(ts_ms / {within_ms})").alias("day")))
    earned = (sold.alias("p").join(spans.alias("s"), F.expr(
        "p.user_name = s.user_name and p.day = s.day and ts_ms between session_start_ms and session_end_ms"), "left")
        .select("purchase_id", "currency", "amount_cents", "campaign"))
    # Whole amounts are added up for each number of sharers.  The few fractions that remain are
    # added in that order, so that reruns agree to the last digit.
    sharers = F.count(F.lit(1)).over(Window.partitionBy("purchase_id"))
    sums = (earned.withColumn("sharers", sharers).groupBy("campaign", "currency", "sharers")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount_cents").alias("cents")))
    parts = sums.groupBy("campaign", "currency").agg(
        F.sum("purchases").alias("purchases"), F.array_sort(F.collect_list(F.struct("sharers", "cents"))).alias("parts"))
    return parts.select("campaign", "currency", "purchases", F.aggregate(
        "parts", F.lit(0.0), lambda total, part: total + part["cents"] / part["sharers"]).alias("revenue_cents"))


PRODUCT_PERFORMANCE_SQL = """
WITH g AS (SELECT url, nullif(regexp_extract(url, '^/p/([0-9]+)-', 1), '') AS number FROM page_catalog WHERE category = 'product'),
v AS (SELECT g.url, count(*) AS views, count(DISTINCT user_name) AS viewers
      FROM (SELECT DISTINCT seq, user_name, split_part(url, '?', 1) AS url FROM click_events WHERE url IS NOT NULL) JOIN g USING (url) GROUP BY 1),
k AS (SELECT g.url, coalesce(sum(quantity), 0) AS cart_units, count(DISTINCT user_name) FILTER (WHERE quantity > 0) AS carters
      FROM (SELECT DISTINCT * FROM cart_updates) c JOIN g ON c.item_ref = 'sku-' || g.number GROUP BY 1),
b AS (SELECT DISTINCT purchase_id, user_name, amount_cents, split_part(url, '?', 1) AS url FROM purchase_events WHERE url IS NOT NULL),
p AS (SELECT url, count(*) FILTER (WHERE amount_cents >= 0) AS purchases, count(*) FILTER (WHERE amount_cents < 0) AS refunds,
             count(DISTINCT user_name) FILTER (WHERE amount_cents >= 0) AS buyers FROM b GROUP BY 1),
x AS (SELECT b.url, count(DISTINCT b.user_name) AS converted
      FROM b JOIN click_events c ON b.user_name = c.user_name AND b.url = split_part(c.url, '?', 1) WHERE amount_cents >= 0 GROUP BY 1)
SELECT g.url, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers, CAST(coalesce(cart_units, 0) AS BIGINT) AS cart_units,
       coalesce(carters, 0) AS carters, coalesce(purchases, 0) AS purchases, coalesce(refunds, 0) AS refunds,
       coalesce(buyers, 0) AS buyers, CASE WHEN viewers > 0 THEN coalesce(converted, 0) / viewers END AS conversion
FROM g LEFT JOIN v USING (url) LEFT JOIN k USING (url) LEFT JOIN p USING (url) LEFT JOIN x USING (url)
"""

CAMPAIGN_REVENUE_SQL = """
WITH c AS (SELECT DISTINCT user_name, ts_ms, list_filter(string_split(substr(url, instr(url, '?') + 1), '&'), lambda x: starts_with(x, 'ref='))[1][5:] AS campaign
           FROM click_events WHERE contains(url, '?')),
p AS (SELECT DISTINCT purchase_id, user_name, ts_ms, amount_cents, currency FROM purchase_events WHERE amount_cents >= 0),
m AS (SELECT DISTINCT purchase_id, campaign, currency, amount_cents
      FROM p LEFT JOIN (SELECT * FROM c WHERE campaign <> '') c
        ON p.user_name = c.user_name AND c.ts_ms BETWEEN p.ts_ms - 86400000 AND p.ts_ms),
n AS (SELECT *, count(*) OVER (PARTITION BY purchase_id) AS sharers FROM m),
s AS (SELECT campaign, currency, sharers, count(*) AS purchases, sum(amount_cents) AS cents FROM n GROUP BY campaign, currency, sharers)
SELECT campaign, currency, CAST(sum(purchases) AS BIGINT) AS purchases, sum(cents / sharers ORDER BY sharers) AS revenue_cents
FROM s GROUP BY campaign, currency
"""
