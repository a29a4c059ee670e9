"""Two-input operators: time-bounded joins, co-groups and dimension lookups.

Time-bounded joins add a time bucket to the join key.  The join then runs per
(key, bucket), so a hot user's rows are spread over many tasks and a task only
compares rows that are close in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import window_start

# Dimension tables smaller than this are broadcast; larger ones are joined
# with a shuffle (adaptive execution may still split skewed partitions).
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Most right rows that time-bounded joins put in one pack, and the groups over which they
# spread the left rows of one time range.
PACK, SLICES = 128, 6


def _floor_div(c: Column, d: int) -> Column:
    return (c - F.pmod(c, F.lit(d))) / F.lit(d)


def _in_packs(rows: DataFrame, on: list[str], order: str) -> DataFrame:
    """Rows equal in ``on`` as lists (``_pack``) of at most ``PACK`` neighbours in ``order``."""
    number = F.row_number().over(Window.partitionBy(*on).orderBy(order))
    row = F.struct(*[c for c in rows.columns if c not in on])
    return (rows.withColumn("_no", F.floor((number - 1) / PACK))
            .groupBy(*on, "_no").agg(F.collect_list(row).alias("_pack")).drop("_no"))


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str,
                  right_ts: str, lo_ms: int, hi_ms: int, how: str = "inner",
                  bucket_ms: int | None = None) -> DataFrame:
    """Rows with equal ``key`` and ``left_ts + lo_ms <= right_ts <= left_ts + hi_ms``.

    Both sides get a time bucket of width ``bucket_ms`` (default a ``SLICES``-th of
    ``hi - lo``).  Each left row sits in exactly one bucket and each right row is copied to
    the buckets whose rows may reach it, so every matching pair meets exactly once and the
    right side should be the smaller one.  Right rows are joined in packs of neighbours in
    time.  A pack meets all left rows of its bucket in turn, so its few values repeat at short
    distance and files with very many pairs stay small.  ``how`` may be ``inner`` or ``left``;
    for ``left`` a left row appears once per pack without partner with null right columns, so
    callers aggregate per left row.
    Column names of the two inputs must not clash.
    """
    width = bucket_ms or max(1, (hi_ms - lo_ms) // SLICES)
    first = _floor_div(F.col(right_ts) - F.lit(hi_ms), width).cast("long")
    last = _floor_div(F.col(right_ts) - F.lit(lo_ms), width).cast("long")
    lb = left.withColumn("_lb", _floor_div(F.col(left_ts), width).cast("long"))
    rb = _in_packs(right.withColumnRenamed(key, "_rkey").withColumn("_rb", F.explode(F.sequence(first, last))), ["_rkey", "_rb"], right_ts)
    met = rb.hint("merge").join(lb, (rb["_rkey"] == lb[key]) & (rb["_rb"] == lb["_lb"]), "right" if how == "left" else how)

    def within(time: Column) -> Column:
        return time.between(F.col(left_ts) + F.lit(lo_ms), F.col(left_ts) + F.lit(hi_ms))

    if how == "left":
        return met.select(*left.columns, F.inline_outer(F.filter("_pack", lambda row: within(row[right_ts]))))
    return met.select(*left.columns, F.inline("_pack")).where(within(F.col(right_ts)))


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str,
                right_ts: str, size_ms: int) -> DataFrame:
    """Inner join of rows sharing ``key`` and the same tumbling window; adds
    ``window_start_ms``.  A window's left rows are spread over ``SLICES`` groups, each of which
    meets all of its right rows, in packs as in :func:`interval_join`."""
    lw = (left.withColumn("window_start_ms", window_start(left_ts, size_ms))
          .withColumn("_slice", F.floor((F.col(left_ts) - F.col("window_start_ms")) * SLICES / size_ms).cast("int")))
    rw = (right.withColumnRenamed(key, "_rkey").withColumn("_rws", window_start(right_ts, size_ms))
          .withColumn("_rslice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))))
    packs = _in_packs(rw, ["_rkey", "_rws", "_rslice"], right_ts)
    cond = (packs["_rkey"] == lw[key]) & (packs["_rws"] == lw["window_start_ms"]) & (packs["_rslice"] == lw["_slice"])
    return packs.hint("merge").join(lw, cond).select(*left.columns, "window_start_ms", F.inline("_pack"))


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of the string and binary values plus 8 per other value, summed
    over all rows by Spark: an upper-bound-style size check before a
    broadcast."""
    parts = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("long") + F.lit(8))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    row = df.agg(F.sum(total).alias("b")).first()
    return int(row["b"] or 0)


def join_dimension(facts: DataFrame, dim: DataFrame, on: str, how: str = "left",
                   max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                   hot_rows: int | None = None) -> DataFrame:
    """Join a fact table to a dimension unique on ``on``.

    A dimension measured under ``max_broadcast_bytes`` is broadcast.  A larger
    one is shuffle-joined, except for hot keys - keys with more than
    ``hot_rows`` fact rows (default: the running-aggregate bucket budget) and a
    fixed share of all rows, which bounds their number.  Their fact rows join a
    broadcast of just their dimension rows, so no task receives a hot key's
    rows through the shuffle.
    """
    if estimated_bytes(dim) <= max_broadcast_bytes:
        return facts.join(F.broadcast(dim), on, how)
    from eventide.operators.prefix import hot_keys, rows_per_bucket_setting

    hot = hot_keys(facts.filter(F.col(on).isNotNull()), [on], hot_rows or rows_per_bucket_setting(facts))
    if hot is None:
        return facts.join(dim, on, how)
    hot = F.broadcast(hot)
    hot_dim = F.broadcast(dim.join(hot, on, "left_semi"))
    cold = facts.join(hot, on, "left_anti").join(dim, on, how)
    warm = facts.join(hot, on, "left_semi").join(hot_dim, on, how)
    return cold.unionByName(warm)
