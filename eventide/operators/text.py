"""Word splitting and counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import split_drop_trailing

# Running counts are generated in chunks of this many rows so a very common
# word never becomes one huge array in one task.
RUN_CHUNK = 100_000


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token: the line split at every single space, trailing empty
    tokens dropped (Java split rule).  No case folding or trimming."""
    return lines.select(F.explode(split_drop_trailing(value_col, " ")).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Final count per distinct token; partial counts are combined map-side."""
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_counts(counts: DataFrame, chunk: int = RUN_CHUNK) -> DataFrame:
    """Expand (word, c) into (word, 1) .. (word, c).

    Counts are first cut into chunks of ``chunk`` numbers; each chunk is a
    separate row (and can land in another task) before it is expanded.
    """
    chunks = counts.select("word", "n", F.explode(
        F.sequence(F.lit(0).cast("long"), F.expr(f"(n - 1) div {chunk}"))).alias("_chunk"))
    lo = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    hi = F.least(F.col("n"), (F.col("_chunk") + F.lit(1)) * F.lit(chunk))
    return chunks.select("word", F.explode(F.sequence(lo, hi)).alias("n"))
