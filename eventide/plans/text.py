"""Word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.text import running_counts, word_count as count_words
from eventide.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every space-separated token over all lines."""
    return count_words(read_table(spark, data_dir, "text_lines"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence, the token's count so far: (w, 1) .. (w, c)."""
    return running_counts(word_count(spark, data_dir))


_TOKENS = r"""
WITH p AS (SELECT value, regexp_replace(value, ' +$', '') AS body FROM text_lines),
t AS (SELECT CASE WHEN value = '' THEN [''] WHEN body = '' THEN []::VARCHAR[]
             ELSE string_split(body, ' ') END AS toks FROM p),
w AS (SELECT unnest(toks) AS word FROM t)
"""
WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS n FROM w GROUP BY word"
WORD_COUNT_RUNNING_SQL = _TOKENS + """
SELECT word, row_number() OVER (PARTITION BY word) AS n FROM w
"""
