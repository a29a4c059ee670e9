"""Top-N per group and the text report built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: list[str], value_col: str, tie_col: str,
          n: int | None, ascending: bool = False, rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` best rows per group, numbered 1..n in ``rank_col``.

    Order is ``value_col`` descending (ascending if asked), ties broken by
    ``tie_col`` ascending.  With ``row_number`` followed by ``rank <= n`` Spark
    plans a group limit on each map partition before the shuffle, so at most n
    rows per group and partition are exchanged.  ``n=None`` ranks every row.
    """
    value = F.col(value_col).asc() if ascending else F.col(value_col).desc()
    w = Window.partitionBy(*group_cols).orderBy(value, F.col(tie_col).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col(rank_col) <= n)
    return ranked


def top_n_report(ranked: DataFrame, group_col: str, rank_col: str = "rank",
                 url_col: str = "url", views_col: str = "views",
                 rule: str = "====", header: str = "window end: ",
                 also_group_by: list[str] | None = None) -> DataFrame:
    """One text block per group: a rule line, a header with the group value,
    one ``No. <rank> url: <url> views: <views>`` line per rank, a rule line.

    ``also_group_by`` names columns that determine the group as well (for
    example the window start the rows were ranked by), so the grouping can
    reuse the ranking's partitioning instead of shuffling again."""
    items = F.array_sort(F.collect_list(F.struct(rank_col, url_col, views_col)))
    lines = F.transform(items, lambda r: F.format_string(
        "No. %d url: %s views: %d", r[rank_col], r[url_col], r[views_col]))
    body = F.array_join(lines, "\n")
    report = F.concat(F.lit(rule + "\n" + header), F.col(group_col).cast("string"),
                      F.lit("\n"), body, F.lit("\n" + rule))
    return ranked.groupBy(*(also_group_by or []), group_col).agg(report.alias("report"))
