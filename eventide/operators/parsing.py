"""Parsing of raw ``user, url, epoch_ms`` click lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import strict_long, strip_controls


def parse_click_text(value: Column) -> Column:
    """Struct (ok, user_name, url, ts_ms) parsed from one line.

    The line is split at every comma; at least three fields are needed and
    later ones are ignored.  Fields are stripped of U+0000..U+0020 at both
    ends; the third must be a signed decimal that fits 64 bits.  Rejected
    lines give ok = false and null fields.
    """
    fields = F.split(value, ",", -1)
    ts = strict_long(strip_controls(F.try_element_at(fields, F.lit(3))))
    ok = value.isNotNull() & (F.size(fields) >= 3) & ts.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, strip_controls(F.try_element_at(fields, F.lit(1)))).alias("user_name"),
        F.when(ok, strip_controls(F.try_element_at(fields, F.lit(2)))).alias("url"),
        F.when(ok, ts).alias("ts_ms"))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep the input's columns except the value and add ok, user_name, url, ts_ms."""
    keep = [c for c in lines.columns if c != value_col]
    return lines.select(*keep, parse_click_text(F.col(value_col)).alias("_p")).select(
        *keep, "_p.ok", "_p.user_name", "_p.url", "_p.ts_ms")
