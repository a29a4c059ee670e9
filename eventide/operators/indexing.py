"""Dense 0-based row numbers over a sorted table, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_dense_index(df: DataFrame, order_col: str, name: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 in ``order_col`` order (values must be unique).

    The table is range-partitioned and sorted; each row's position inside its
    partition comes from ``monotonically_increasing_id`` and each partition's
    offset from a prefix over per-partition counts - a table with one row per
    partition, which is broadcast.  No step sees the whole table in one task.
    """
    ordered = df.orderBy(order_col)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mid", F.monotonically_increasing_id()))
    local = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_pos")).drop("_pid", "_mid", "_pos", "_off")
