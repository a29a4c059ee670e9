"""Event-time progress audited per arrival.

A stream's watermark after some arrivals is the largest event time seen so far
minus the allowed disorder.  On a table with an arrival-order column the
watermark each row met on arrival is a running maximum over all earlier
arrivals - a prefix over the whole table.  It is computed with the bucketed
prefix of :mod:`eventide.operators.prefix`, so it runs in parallel over
arrival ranges instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.prefix import Agg, running


def max_before(df: DataFrame, order_col: str, values: dict[str, Column],
               rows_per_bucket: int | None = None, copies: bool = False) -> DataFrame:
    """Add, per name, the largest value over rows with a strictly smaller
    ``order_col`` (null when there is none).  With ``copies=True`` rows equal
    in ``order_col`` are copies of one arrival and one of them is returned."""
    spark = SparkSession.getActiveSession()
    par = spark.sparkContext.defaultParallelism if spark else 1
    aggs = [Agg(name, "max", v, inclusive=False) for name, v in values.items()]
    return running(df, [], [order_col], aggs, rows_per_bucket=rows_per_bucket, min_buckets=par,
                   distinct_on=order_col if copies else None)


def watermark_on_arrival(df: DataFrame, order_col: str, ts_col: str, delay_ms: int,
                         out: str = "watermark_ms",
                         rows_per_bucket: int | None = None, copies: bool = False) -> DataFrame:
    """Add ``out``: max event time over earlier arrivals minus ``delay_ms``
    minus 1 ms (the bounded-disorder watermark), null before any time.
    ``copies=True`` keeps one row per arrival (see :func:`max_before`)."""
    staged = max_before(df, order_col, {"_max_before": F.col(ts_col)}, rows_per_bucket, copies)
    return staged.withColumn(out, F.col("_max_before") - F.lit(delay_ms + 1)).drop("_max_before")


def accepted_by_window(ts_col: str, watermark_col: str, size_ms: int, grace_ms: int) -> Column:
    """True when the row's tumbling window (plus grace) is still open under
    the watermark it met: no watermark yet, or end + grace - 1 > watermark."""
    end = F.col(ts_col) - F.pmod(F.col(ts_col), F.lit(size_ms)) + F.lit(size_ms)
    return F.col(watermark_col).isNull() | (end + F.lit(grace_ms - 1) > F.col(watermark_col))
