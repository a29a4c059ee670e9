"""Event-time windows on epoch-millisecond columns.

Windows are half-open ``[start, end)`` and aligned to the epoch.  Batch jobs
assign windows with integer arithmetic on the millisecond column (exact, no
time-zone or timestamp rounding), then aggregate with ordinary ``groupBy``,
which Spark plans as a partial (map-side) aggregate followed by one shuffle.
A hot key or hot url therefore never concentrates raw rows in one task.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import sliding_window_starts, window_start
from eventide.operators.prefix import Agg, running


def with_tumbling_window(df: DataFrame, ts_col: str, size_ms: int,
                         start: str = "window_start_ms", end: str | None = "window_end_ms") -> DataFrame:
    out = df.withColumn(start, window_start(ts_col, size_ms))
    if end:
        out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out


def with_sliding_windows(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int,
                         start: str = "window_start_ms", end: str | None = "window_end_ms") -> DataFrame:
    """One output row per (input row, sliding window holding it)."""
    out = df.withColumn(start, F.explode(sliding_window_starts(ts_col, size_ms, slide_ms)))
    if end:
        out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out


def tumbling_count(df: DataFrame, keys: list[str], ts_col: str, size_ms: int,
                   count_name: str = "pv") -> DataFrame:
    """Rows per key per tumbling window (only non-empty windows)."""
    return (with_tumbling_window(df, ts_col, size_ms)
            .groupBy("window_start_ms", "window_end_ms", *keys)
            .agg(F.count(F.lit(1)).alias(count_name)))


def sliding_count(df: DataFrame, keys: list[str], ts_col: str, size_ms: int,
                  slide_ms: int, count_name: str = "views") -> DataFrame:
    """Rows per key per sliding window; each row counts in size/slide windows."""
    return (with_sliding_windows(df, ts_col, size_ms, slide_ms)
            .groupBy("window_start_ms", "window_end_ms", *keys)
            .agg(F.count(F.lit(1)).alias(count_name)))


def session_buckets(df: DataFrame, key: str, ts_col: str, gap_ms: int, width_ms: int | None = None,
                    distinct_on: str | None = None) -> DataFrame:
    """Session of every (key, time bucket) that holds rows.

    Two rows in one epoch-aligned bucket of ``width_ms`` (at most and by default
    ``gap_ms``) are less than a gap apart, so a session can only break *between* buckets.  Each bucket is
    reduced to (first, last, rows) by a partial aggregate, and breaks are found
    on that small table: a key has at most span/gap buckets, however many rows
    it holds.  Returns key, ``_sb`` (bucket start), ``bucket_first``,
    ``bucket_last``, ``bucket_rows``, ``session_start_ms``,
    ``rows_before`` (rows of the session in earlier buckets).  Copies, which are equal in
    ``distinct_on``, count once.
    """
    rows = df.withColumn("_sb", window_start(ts_col, width_ms or gap_ms))
    if distinct_on:
        rows = rows.select(key, "_sb", ts_col, distinct_on).repartition(key, "_sb").distinct()
    b = (rows.groupBy(key, "_sb")
           .agg(F.min(ts_col).alias("bucket_first"), F.max(ts_col).alias("bucket_last"),
                F.count(F.lit(1)).alias("bucket_rows")))
    w = Window.partitionBy(key).orderBy("_sb")
    prev_last = F.lag("bucket_last").over(w)
    starts = F.when(prev_last.isNull() | (F.col("bucket_first") - prev_last > F.lit(gap_ms)),
                    F.col("bucket_first"))
    b = b.withColumn("_start_here", starts)
    b = b.withColumn("session_start_ms", F.max("_start_here").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_start_here")
    ws = (Window.partitionBy(key, "session_start_ms").orderBy("_sb")
          .rowsBetween(Window.unboundedPreceding, -1))
    return b.withColumn("rows_before", F.coalesce(F.sum("bucket_rows").over(ws), F.lit(0)))


def sessions(df: DataFrame, key: str, ts_col: str, gap_ms: int) -> DataFrame:
    """One row per session: key, session_start_ms, session_end_ms (last + gap), pv.

    Rows whose times differ by at most ``gap_ms`` (in time order) share a
    session.  Null keys or times must be filtered by the caller.
    """
    b = session_buckets(df, key, ts_col, gap_ms)
    return (b.groupBy(key, "session_start_ms")
             .agg((F.max("bucket_last") + F.lit(gap_ms)).alias("session_end_ms"),
                  F.sum("bucket_rows").alias("pv")))


def with_session_start(df: DataFrame, key: str, ts_col: str, gap_ms: int, width_ms: int | None = None,
                       among: DataFrame | None = None) -> DataFrame:
    """Add ``session_start_ms`` to every row (rows with null key or time must
    be filtered by the caller).  Returns the rows with ``_sb`` (time bucket)
    and ``rows_before`` (rows of the session in earlier buckets) as well.
    Sessions are those of the rows ``among`` which ``df`` is, by default its own."""
    b = session_buckets(df if among is None else among, key, ts_col, gap_ms, width_ms).select(
        F.col(key).alias("_sk"), F.col("_sb").alias("_sb2"), "session_start_ms", "rows_before")
    rows = df.withColumn("_sb", window_start(ts_col, width_ms or gap_ms))
    out = rows.join(b, (rows[key] == b["_sk"]) & (rows["_sb"] == b["_sb2"]), "inner")
    return out.drop("_sk", "_sb2")


def assign_sessions(df: DataFrame, key: str, ts_col: str, tie_col: str, gap_ms: int, about: DataFrame | None = None) -> DataFrame:
    """Add ``session_start_ms`` and ``session_index`` (1-based within the
    session, in (time, tie) order) to every row.  Of copies, which are equal in ``tie_col``,
    one is returned.

    Rows are shuffled once, by key and gap bucket, which spreads a hot key over tasks.  The
    columns of ``about``, which has at most one row for each key, are added by way of the
    buckets, of which no key has many.
    """
    b = session_buckets(df, key, ts_col, gap_ms, distinct_on=tie_col)
    added = []
    if about is not None:
        b, added = b.join(about, key, "left"), [c for c in about.columns if c != key]
    b = b.select(F.col(key).alias("_sk"), F.col("_sb").alias("_sb2"), "session_start_ms", "rows_before", *added)
    w = Window.partitionBy(key, "_sb").orderBy(ts_col, tie_col)
    rows = df.withColumn("_sb", window_start(ts_col, gap_ms))
    rows = rows.select("*", F.dense_rank().over(w).alias("_at"), F.lag(tie_col).over(w).alias("_last")).where(f"_last is null or _last <> `{tie_col}`")
    out = rows.join(b, (rows[key] == b["_sk"]) & (rows["_sb"] == b["_sb2"]))
    return out.select(*df.columns, "session_start_ms", (F.col("rows_before") + F.col("_at")).cast("int").alias("session_index"), *added)


def count_windows(df: DataFrame, key: str, order_col: str, size: int, aggs: Iterable[Column],
                  rows_per_bucket: int | None = None, slide: int | None = None) -> DataFrame:
    """Windows of ``size`` consecutive rows per key in ``order_col`` order, a new one beginning
    every ``slide`` rows (by default and at least ``size``, so that none overlap).  Windows that
    the key's rows don't fill are withheld.

    Row numbers come from the bucketed running count, so a hot key is numbered
    in parallel; the windows are then an ordinary aggregate.
    """
    slide = slide or size
    numbered = running(df, [key], [order_col], [Agg("_rn", "count", F.lit(1))], rows_per_bucket=rows_per_bucket)
    placed = numbered.where(f"(_rn - 1) % {slide} < {size}").withColumn("window_no", F.expr(f"(_rn - 1) div {slide} + 1"))
    return (placed.groupBy(key, "window_no")
            .agg(F.count(F.lit(1)).alias("_rows"), *aggs)
            .filter(F.col("_rows") == size).drop("_rows"))


def overlapping_count_windows(df: DataFrame, key: str, order_col: str, size: int, slide: int, aggs: dict[str, Column],
                              rows_per_block: int = 10_000) -> DataFrame:
    """As :func:`count_windows` with a ``slide`` below ``size``; ``aggs`` are aggregates by name.

    A key's numbered rows are cut into blocks, each with the few rows after it that its last
    windows need.  So a row is shuffled about once, however many windows hold it.  Each window
    is aggregated from its rows, which suits short windows.
    """
    numbered = running(df, [key], [order_col], [Agg("_rn", "count", F.lit(1))])
    block = max(size, rows_per_block)
    own = f"(_rn - 1) div {block}"
    rows = numbered.withColumn("_block", F.explode(F.expr(f"sequence(greatest(_rn - {size}, 0) div {block}, {own})")))
    w = Window.partitionBy(key, "_block").orderBy("_rn").rowsBetween(0, size - 1)
    found = rows.select(key, "_rn", "_block", F.count(F.lit(1)).over(w).alias("_rows"), *[agg.over(w).alias(name) for name, agg in aggs.items()])
    return (found.where(f"_rows = {size} and (_rn - 1) % {slide} = 0 and _block = {own}")
            .select(key, F.expr(f"(_rn - 1) div {slide} + 1").alias("window_no"), *aggs))
