"""Running (prefix) aggregates that stay parallel when one key is hot.

A plain ``sum(x).over(Window.partitionBy(key).orderBy(seq))`` sends every row
of a key to one task.  When one user holds a third of a 100 TB table that task
never finishes.  :func:`running` computes the same columns in four steps:

1. cut the ordering column into contiguous ranges ("buckets") sized from the
   data's own min, max and row count, so an average bucket holds about
   ``rows_per_bucket`` rows of the whole table;
2. find the hot keys - those holding more than ``rows_per_bucket`` rows on
   their own and more than ``HOT_SHARE`` of all rows; only they keep their
   range buckets, every other key stays whole;
3. compute the aggregate inside each (key, bucket) with a window - a hot key
   is now spread over many tasks;
4. aggregate each hot (key, bucket) to one row, take the prefix of those
   totals over earlier buckets (a small table), and join it back as a carry
   on the window's own partitioning, so the rows are shuffled once.

Only associative aggregates are allowed (sum, count, max, min; max/min over a
struct give max_by/min_by and "last row so far").  When the input fits one
bucket, or no key is hot, the plan is a single window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Session setting that overrides the bucket size for every running aggregate.
ROWS_PER_BUCKET_CONF = "eventide.prefix.rowsPerBucket"
BUCKET = "_bucket"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column ``name`` = ``kind`` of ``value``.

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``.  ``inclusive=False``
    aggregates strictly earlier rows only.
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return (F.when(carry.isNull(), local)
                .when(local.isNull(), carry)
                .otherwise(carry + local))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def bucket_count(n_rows: int, rows_per_bucket: int, min_buckets: int = 1) -> int:
    return max(min_buckets, math.ceil(n_rows / max(1, rows_per_bucket)), 1)


def with_order_buckets(df: DataFrame, order_col: str, rows_per_bucket: int,
                       min_buckets: int = 1, rows: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_bucket``: a contiguous range of ``order_col`` values.

    The count is chosen so an average bucket holds ``rows_per_bucket`` rows.
    Buckets are equal-width ranges between two quantiles that leave half a bucket
    of rows outside on either side; the first and last bucket take those as well,
    so a few far-off values (a broken clock) do not stretch the ranges.  Only the
    statistics reach the driver.  Bucket numbers rise with the column, so ordering
    by (bucket, column) is ordering by the column.  The ``rows`` are counted unless given.
    """
    n = df.agg(F.count(order_col)).first()[0] if rows is None else rows
    nb = bucket_count(n, rows_per_bucket, min_buckets)
    if nb == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("long")), 1
    tail = 1 / (2 * nb)
    lo, hi = df.agg(F.percentile_approx(order_col, [tail, 1 - tail], 20 * nb)).first()[0]
    width = (int(hi) - int(lo)) // nb + 1
    if int(hi) - int(lo) < 2 ** 62:
        # Clipped before the subtraction, which then can't overflow; integral
        # division keeps the bucket exact for 64-bit ids.
        expr = F.expr(f"(greatest(least(`{order_col}`, {int(hi)}L), {int(lo)}L) - ({int(lo)}L)) div {width}L")
        expr = F.when(F.col(order_col).isNotNull(), expr)
    else:
        # A range this wide would overflow the subtraction; floating point is
        # still monotone, which is all the buckets need.
        expr = F.floor((F.col(order_col).cast("double") - F.lit(float(lo))) / F.lit(float(width))).cast("long")
    return df.withColumn(BUCKET, expr), nb


def rows_per_bucket_setting(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_BUCKET


def running(df: DataFrame, keys: list[str], order: list[str | Column],
            aggs: list[Agg], bucket_on: str | None = None,
            rows_per_bucket: int | None = None,
            min_buckets: int = 1, distinct_on: str | None = None,
            sizes: DataFrame | None = None) -> DataFrame:
    """Add the running aggregates ``aggs`` per ``keys`` in ``order``.

    Rows are taken in ``order`` (ties among identical rows in any order, each
    row counted once: a ROWS frame).  ``bucket_on`` names the column that
    leads ``order`` and is used to form buckets; ``None`` uses the first
    ``order`` column.  Null keys form one group, as in SQL GROUP BY.
    ``rows_per_bucket`` defaults to the session setting
    ``eventide.prefix.rowsPerBucket`` or :data:`DEFAULT_ROWS_PER_BUCKET`.

    ``distinct_on`` names a column whose equal values mark copies of one
    row (copies agree on every order column, so they sit next to each other).
    Only the first copy is returned; its frame holds no other copy, so its
    aggregates are those of the deduplicated rows.  Per-bucket totals ignore
    copies only for max and min, so only those are allowed.  This replaces a
    separate deduplication shuffle.

    ``sizes`` has the number of rows (``_n``) of each of the ``keys``, where the caller
    knows it.  ``df`` is then not read to count rows and to find hot keys.
    """
    if distinct_on is not None and any(a.kind not in ("max", "min") for a in aggs):
        raise ValueError("distinct_on allows max and min aggregates only")
    if rows_per_bucket is None:
        rows_per_bucket = rows_per_bucket_setting(df)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    lead = bucket_on or (order[0] if isinstance(order[0], str) else None)
    if lead is None:
        raise ValueError("bucket_on is required when order starts with an expression")
    if not keys:        # a task may get several of these buckets, so they are smaller
        rows_per_bucket = max(1, rows_per_bucket // 4)
    rows = None
    if sizes is not None:
        rows, largest = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.max("_n"), F.lit(0))).first()
        nb = bucket_count(rows, rows_per_bucket, min_buckets)
        if nb > 1 and largest <= rows_per_bucket:       # no key is hot, so no ranges are needed
            return _single_bucket(_spread(df, keys, nb), keys, order_cols, aggs, distinct_on)
    staged, nb = with_order_buckets(df, lead, rows_per_bucket, min_buckets, rows)
    if nb == 1:
        return _single_bucket(staged, keys, order_cols, aggs, distinct_on).drop(BUCKET)

    # Null keys form one group.  A null-safe join would make Spark join on
    # coalesce/isnull expressions and shuffle the big side a second time, so
    # each key becomes two non-null columns (value or default, is-null flag)
    # used alike by the window, the totals and a plain equi-join.
    plain: dict[str, Column] = {}
    for j, k in enumerate(keys):
        plain |= {f"_kv_{j}": F.coalesce(F.col(k), _default_for(staged, k)), f"_kn_{j}": F.col(k).isNull()}
    kcols = list(plain)
    staged = staged.withColumns(plain) if keys else staged
    totals_src = staged
    if keys:
        split = _split_hot_keys(staged, kcols, rows_per_bucket, None if sizes is None else sizes.withColumns(plain))
        if split is None:
            return _single_bucket(_spread(staged, keys, nb), keys, order_cols, aggs, distinct_on).drop(BUCKET, *kcols)
        staged, totals_src = split
    part = kcols + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    out = _spread(staged, part, nb)
    local_names = {}
    for i, a in enumerate(aggs):
        local_names[a.name] = f"_local_{i}"
        out = out.withColumn(local_names[a.name], _LOCAL[a.kind](a.value).over(_frame(w, a)))
    if distinct_on is not None:
        out = _first_copies(out, w, distinct_on)

    # Per (key, bucket) totals, then the prefix of totals over earlier buckets.
    totals = totals_src.groupBy(*part).agg(
        *[_LOCAL[a.kind](a.value).alias(f"_tot_{i}") for i, a in enumerate(aggs)])
    wb = (Window.partitionBy(*kcols).orderBy(BUCKET) if kcols else Window.orderBy(BUCKET))
    wb = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[_CARRY[a.kind](F.col(f"_tot_{i}")).over(wb).alias(f"_carry_{i}")
                                   for i, a in enumerate(aggs)])
    if not keys:
        # One row per bucket and the bucket count is known: a proven bound.
        carry = F.broadcast(carry)
    joined = out.join(carry, on=part, how="left")
    for i, a in enumerate(aggs):
        joined = joined.withColumn(a.name, _combine(a.kind, F.col(f"_carry_{i}"),
                                                    F.col(local_names[a.name])))
    drop = list(local_names.values()) + [f"_carry_{i}" for i in range(len(aggs))] + part
    return joined.drop(*drop)


def _spread(df: DataFrame, part: list[str], buckets: int) -> DataFrame:
    """Rows shuffled by ``part`` to a fixed number of tasks, about a bucket of rows each.

    Rows of running aggregates compress so well that tasks joined by their shuffled size would
    hold many millions of them."""
    return df.repartition(max(buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *part)


def totals(df: DataFrame, keys: list[str], aggs: list[Agg]) -> DataFrame:
    """The aggregates over all rows of each key."""
    return df.groupBy(*keys).agg(*[_LOCAL[a.kind](a.value).alias(a.name) for a in aggs])


def carried_on(df: DataFrame, key: str, aggs: list[Agg], before: DataFrame | None) -> DataFrame:
    """Aggregates of new rows (:func:`running` or :func:`totals`), continued from the
    :func:`totals` of all rows ``before`` them.  Null keys are one key."""
    if before is None:
        return df
    from eventide.operators.joins import join_dimension

    same = F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit(""))
    held = before.select(same.alias("_same"), *[F.col(a.name).alias(f"_held_{a.name}") for a in aggs])
    joined = join_dimension(df.withColumn("_same", same), held, "_same", "left")
    return joined.withColumns({a.name: _combine(a.kind, F.col(f"_held_{a.name}"), F.col(a.name)) for a in aggs}).select(df.columns)


# A hot key holds at least this share of all rows, so there are never more hot
# keys than its inverse and a table of them can be broadcast.
HOT_SHARE = 1 / 100_000


def hot_keys(rows: DataFrame, keys: list[str], least_rows: int, sizes: DataFrame | None = None) -> DataFrame | None:
    """The distinct ``keys`` that hold more than ``least_rows`` rows and more than
    ``HOT_SHARE`` of all rows, as a small local table; None if there are none.  ``sizes`` has
    the number of rows (``_n``) of each key, if it is known."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) if sizes is None else sizes
    total = rows.count() if sizes is None else sizes.agg(F.sum("_n")).first()[0]
    # Those above the least number may be many on a very large table; all rows together set the bar.
    hot = counts.where((F.col("_n") > least_rows) & (F.col("_n") > F.lit(HOT_SHARE * total))).select(*keys)
    found = hot.collect()
    return rows.sparkSession.createDataFrame(found, hot.schema) if found else None


def _split_hot_keys(staged: DataFrame, kcols: list[str], rows_per_bucket: int,
                    sizes: DataFrame | None = None) -> tuple[DataFrame, DataFrame] | None:
    """Keep range buckets only for hot keys; every other key gets the single bucket
    -1 and needs no carry.

    Returns the rows with adjusted buckets and the rows of hot keys, or None if no
    key is hot.
    """
    hot = hot_keys(staged, kcols, rows_per_bucket, sizes)
    if hot is None:
        return None
    flagged = staged.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), kcols, "left")
    whole = F.lit(-1).cast("long")
    flagged = flagged.withColumn(BUCKET, F.when(F.col("_hot").isNotNull(), F.col(BUCKET)).otherwise(whole))
    return flagged.drop("_hot"), flagged.filter(F.col("_hot").isNotNull()).drop("_hot")


def _frame(w, a: Agg):
    end = Window.currentRow if a.inclusive else -1
    return w.rowsBetween(Window.unboundedPreceding, end)


def _first_copies(df: DataFrame, w, distinct_on: str) -> DataFrame:
    prev = F.lag(distinct_on).over(w)
    flagged = df.withColumn("_repeat", prev.isNotNull() & (prev == F.col(distinct_on)))
    return flagged.filter(~F.col("_repeat")).drop("_repeat")


def _single_bucket(df: DataFrame, keys: list[str], order_cols: list[Column], aggs: list[Agg],
                   distinct_on: str | None = None) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_cols) if keys else Window.orderBy(*order_cols)
    out = df
    for a in aggs:
        col = _LOCAL[a.kind](a.value).over(_frame(w, a))
        if a.kind == "count":
            col = F.coalesce(col, F.lit(0))
        out = out.withColumn(a.name, col)
    if distinct_on is not None:
        out = _first_copies(out, w, distinct_on)
    return out


def _default_for(df: DataFrame, col: str) -> Column:
    t = df.schema[col].dataType.simpleString()
    if t == "string":
        return F.lit("")
    if t == "boolean":
        return F.lit(False)
    if t in ("tinyint", "smallint", "int", "bigint", "float", "double") or t.startswith("decimal"):
        return F.lit(0).cast(t)
    return F.lit(None).cast(t)
