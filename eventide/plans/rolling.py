"""Per-row running aggregates: after every row, the aggregate of its key so far.

Rows are taken in arrival order (``seq``); replayed copies of a row each count.
All jobs use the bucketed prefix of :mod:`eventide.operators.prefix`, so one
user holding a large share of the rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.prefix import Agg, running
from eventide.operators.windows import count_windows, overlapping_count_windows
from eventide.sources.tables import carts, clicks

CART_COLS = ["seq", "user_name", "quantity", "item_ref"]


def _carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts(spark, data_dir).filter(F.col("user_name").isNotNull())


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of quantity per user (null while all quantities are null)."""
    df = running(_carts(spark, data_dir), ["user_name"], ["seq"],
                 [Agg("running_sum", "sum", F.col("quantity").cast("long"))])
    return df.select(*CART_COLS, "running_sum")


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    df = running(_carts(spark, data_dir), ["user_name"], ["seq"],
                 [Agg("running_max", "max", F.col("quantity"))])
    return df.select(*CART_COLS, "running_max")


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    df = running(_carts(spark, data_dir), ["user_name"], ["seq"],
                 [Agg("running_min", "min", F.col("quantity"))])
    return df.select(*CART_COLS, "running_min")


def _best_so_far(df: DataFrame, largest: bool) -> DataFrame:
    """The whole record with the largest (smallest) quantity so far; among
    equal quantities the earliest record wins."""
    q = F.col("quantity")
    if largest:
        rec = F.struct(q.alias("q"), (-F.col("seq")).alias("tie"), F.col("seq").alias("s"),
                       F.col("item_ref").alias("i"))
    else:
        rec = F.struct(q.alias("q"), F.col("seq").alias("tie"), F.col("seq").alias("s"),
                       F.col("item_ref").alias("i"))
    rec = F.when(q.isNotNull(), rec)
    out = running(df, ["user_name"], ["seq"], [Agg("_best", "max" if largest else "min", rec)])
    return out.select(*CART_COLS, F.col("_best.s").alias("best_seq"),
                      F.col("_best.q").alias("best_quantity"), F.col("_best.i").alias("best_item_ref"))


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return _best_so_far(_carts(spark, data_dir), largest=True)


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return _best_so_far(_carts(spark, data_dir), largest=False)


def _clicks_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(spark, data_dir).filter(F.col("user_name").isNotNull())


def rolling_max_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time so far per user, other fields frozen at the user's
    first click - so a row may match no input row."""
    df = running(_clicks_with_user(spark, data_dir), ["user_name"], ["seq"], [
        Agg("_first", "min", F.struct("seq", "url")),
        Agg("max_ts_ms", "max", F.col("ts_ms"))])
    return df.select("seq", "user_name", F.col("_first.url").alias("first_url"), "max_ts_ms")


def rolling_user_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of the user so far, after every click."""
    df = running(_clicks_with_user(spark, data_dir), ["user_name"], ["seq"],
                 [Agg("pv", "count", F.lit(1))])
    return df.select("seq", "user_name", "pv")


def running_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the (user, pv) record with the largest pv produced
    so far across all users; the newest record wins ties.

    Two prefixes: per-user page views (bucketed by user and arrival range),
    then a running maximum of (pv, seq) over the whole stream (bucketed by
    arrival range only).  Replayed copies of one arrival are ordered by their
    pv, which is the order they were counted in.
    """
    pv = running(_clicks_with_user(spark, data_dir).select("seq", "user_name"),
                 ["user_name"], ["seq"], [Agg("pv", "count", F.lit(1))])
    spark_par = spark.sparkContext.defaultParallelism
    rec = F.struct(F.col("pv"), F.col("seq"), F.col("user_name"))
    lead = running(pv, [], ["seq", "pv"], [Agg("_lead", "max", rec)], bucket_on="seq",
                   min_buckets=spark_par)
    return lead.select("seq", F.col("_lead.user_name").alias("leader_user"),
                       F.col("_lead.pv").alias("leader_pv"))


def keyed_state_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every click, the same user's previous url and the time since it."""
    prev = F.struct(F.col("seq"), F.col("url"), F.col("ts_ms"))
    df = running(_clicks_with_user(spark, data_dir), ["user_name"], ["seq"],
                 [Agg("_prev", "max", prev, inclusive=False)])
    return df.select("seq", "user_name", "url", "ts_ms",
                     F.col("_prev.url").alias("prev_url"),
                     F.col("_prev.ts_ms").alias("prev_ts_ms"),
                     (F.col("ts_ms") - F.col("_prev.ts_ms")).alias("gap_ms"))


def count_window(spark: SparkSession, data_dir: str, size: int = 5, slide: int | None = None) -> DataFrame:
    """Every ``size`` consecutive clicks of a user as one group; an incomplete
    last group is withheld.  With a smaller ``slide`` groups overlap."""
    if slide and slide < size:
        out = overlapping_count_windows(_clicks_with_user(spark, data_dir).select("user_name", "seq", "url"), "user_name", "seq", size, slide, {
            "first_seq": F.min("seq"), "last_seq": F.max("seq"), "urls": F.collect_set("url")})
        return out.select("user_name", "window_no", "first_seq", "last_seq", F.size("urls").cast("long").alias("distinct_urls"))
    out = count_windows(_clicks_with_user(spark, data_dir), "user_name", "seq", size, [
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count_distinct("url").alias("distinct_urls")], slide=slide)
    return out.select("user_name", "window_no", "first_seq", "last_seq", "distinct_urls")


def sliding_count_window(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """After every ``slide`` further clicks of a user, the user's latest ``size`` clicks as one
    group."""
    return count_window(spark, data_dir, size, slide)


def global_window(spark: SparkSession, data_dir: str, every: int = 5) -> DataFrame:
    """One endless window per user, reporting running totals every ``every`` clicks."""
    df = running(_clicks_with_user(spark, data_dir), ["user_name"], ["seq"], [
        Agg("rows_so_far", "count", F.lit(1)), Agg("max_ts_ms", "max", F.col("ts_ms"))])
    return (df.filter(F.col("rows_so_far") % every == 0)
              .select("user_name", "rows_so_far", F.col("seq").alias("last_seq"), "max_ts_ms"))


def changelog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user count of non-null urls as a changelog, in arrival order.

    A key's first row inserts (+I); each later row with a url retracts the old
    count (-U) and emits the new one (+U); a later row without url changes
    nothing.  Null user names form one key.
    """
    return changes(running(clicks(spark, data_dir), ["user_name"], ["seq"], url_counts()))


def url_counts() -> list[Agg]:
    return [Agg("_rn", "count", F.lit(1)), Agg("cnt", "count", F.col("url"))]


def changes(df: DataFrame) -> DataFrame:
    """The changelog that follows from rows with their running :func:`url_counts`."""
    change = F.struct
    first = F.array(change(F.lit(0).alias("sub"), F.lit("+I").alias("op"), F.col("cnt").alias("cnt")))
    update = F.array(change(F.lit(0).alias("sub"), F.lit("-U").alias("op"), (F.col("cnt") - 1).alias("cnt")),
                     change(F.lit(1).alias("sub"), F.lit("+U").alias("op"), F.col("cnt").alias("cnt")))
    made = (F.when(F.col("_rn") == 1, first)
            .when(F.col("url").isNotNull(), update)
            .otherwise(F.array().cast("array<struct<sub:int,op:string,cnt:bigint>>")))
    out = df.select("seq", "user_name", F.explode(made).alias("c"))
    return out.select("seq", F.col("c.sub").alias("sub"), F.col("c.op").alias("op"),
                      "user_name", F.col("c.cnt").alias("cnt"))


_CART_RUN = """
SELECT seq, user_name, quantity, item_ref, CAST({agg}(quantity) OVER (
  PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {type}) AS {name}
FROM cart_updates WHERE user_name IS NOT NULL
"""
ROLLING_SUM_SQL = _CART_RUN.format(agg="sum", type="BIGINT", name="running_sum")
ROLLING_MAX_SQL = _CART_RUN.format(agg="max", type="INTEGER", name="running_max")
ROLLING_MIN_SQL = _CART_RUN.format(agg="min", type="INTEGER", name="running_min")

_CART_BEST = """
WITH b AS (
  SELECT seq, user_name, quantity, item_ref, {agg}(CASE WHEN quantity IS NOT NULL
         THEN struct_pack(q := quantity, tie := {tie}, s := seq, i := item_ref) END) OVER (
         PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM cart_updates WHERE user_name IS NOT NULL)
SELECT seq, user_name, quantity, item_ref, best.s AS best_seq, best.q AS best_quantity,
       best.i AS best_item_ref FROM b
"""
ROLLING_MAX_BY_SQL = _CART_BEST.format(agg="max", tie="-seq")
ROLLING_MIN_BY_SQL = _CART_BEST.format(agg="min", tie="seq")

ROLLING_MAX_FIELD_SQL = """
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_url,
       max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms
FROM click_events WHERE user_name IS NOT NULL
"""

ROLLING_USER_PV_SQL = """
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS pv
FROM click_events WHERE user_name IS NOT NULL
"""

RUNNING_LEADER_SQL = """
WITH pv AS (
  SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS pv
  FROM click_events WHERE user_name IS NOT NULL),
lead AS (
  SELECT seq, max(struct_pack(pv := pv, seq := seq, u := user_name)) OVER (
    ORDER BY seq, pv ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l FROM pv)
SELECT seq, l.u AS leader_user, l.pv AS leader_pv FROM lead
"""

KEYED_STATE_PREVIOUS_SQL = """
SELECT seq, user_name, url, ts_ms,
       lag(url) OVER w AS prev_url, lag(ts_ms) OVER w AS prev_ts_ms,
       ts_ms - lag(ts_ms) OVER w AS gap_ms
FROM click_events WHERE user_name IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY seq)
"""

COUNT_WINDOW_SQL = """
WITH n AS (
  SELECT user_name, seq, url, (row_number() OVER (PARTITION BY user_name ORDER BY seq) - 1) // 5 + 1 AS window_no
  FROM click_events WHERE user_name IS NOT NULL)
SELECT user_name, CAST(window_no AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT url) AS distinct_urls
FROM n GROUP BY user_name, window_no HAVING count(*) = 5
"""

SLIDING_COUNT_WINDOW_SQL = """
WITH n AS (
  SELECT user_name, seq, url, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rn
  FROM click_events WHERE user_name IS NOT NULL),
ends AS (SELECT user_name, rn AS last_rn, (rn - {size}) // {slide} + 1 AS window_no FROM n
         WHERE rn >= {size} AND (rn - {size}) % {slide} = 0)
SELECT user_name, CAST(window_no AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT url) AS distinct_urls
FROM ends JOIN n USING (user_name) WHERE rn BETWEEN last_rn - {size} + 1 AND last_rn GROUP BY user_name, window_no
"""
SLIDING_COUNT_WINDOW_5_2_SQL = SLIDING_COUNT_WINDOW_SQL.format(size=5, slide=2)

GLOBAL_WINDOW_SQL = """
WITH n AS (
  SELECT user_name, seq,
         row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rows_so_far,
         max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms
  FROM click_events WHERE user_name IS NOT NULL)
SELECT user_name, CAST(rows_so_far AS BIGINT) AS rows_so_far, seq AS last_seq, max_ts_ms
FROM n WHERE rows_so_far % 5 = 0
"""

CHANGELOG_COUNT_SQL = """
WITH r AS (
  SELECT seq, user_name, url,
         row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rn,
         count(url) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
  FROM click_events)
SELECT seq, CAST(0 AS INTEGER) AS sub, '+I' AS op, user_name, cnt FROM r WHERE rn = 1
UNION ALL
SELECT seq, CAST(0 AS INTEGER), '-U', user_name, cnt - 1 FROM r WHERE rn > 1 AND url IS NOT NULL
UNION ALL
SELECT seq, CAST(1 AS INTEGER), '+U', user_name, cnt FROM r WHERE rn > 1 AND url IS NOT NULL
"""
