"""User-controlled placement of rows in partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """All rows of a key (null included) in one partition, by hash."""
    return df.repartition(num_partitions, F.col(key))


def by_function(df: DataFrame, partition_expr: Column, num_partitions: int) -> DataFrame:
    """Each row goes exactly to partition ``partition_expr`` (0..n-1)."""
    return df.repartitionById(num_partitions, partition_expr.cast("int"))


def rebalance(df: DataFrame, num_partitions: int) -> DataFrame:
    """Spread rows evenly over ``num_partitions`` regardless of key skew."""
    return df.repartition(num_partitions)


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())
