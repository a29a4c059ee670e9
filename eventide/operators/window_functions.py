"""Whole-window Python functions without one Python call per window.

Whole-window functions see every row of one (key, window) at once.
Calling Python once per tiny window (``applyInPandas``) costs far more than
the work itself, so :func:`apply_to_windows` hash-partitions rows by the group
columns, sorts each partition by them and streams Arrow batches through
``mapInPandas``.  Rows of one group are contiguous; a group cut by a batch
boundary is carried into the next batch, so every call receives only whole
groups.  Memory per task is one batch plus one group.
"""

from __future__ import annotations

from typing import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _whole_groups(batches: Iterator["object"], group_cols: list[str],
                  fn: Callable[["object"], "object"]) -> Iterator["object"]:
    import pandas as pd

    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if not len(pdf):
            continue
        last = pdf.iloc[-1]
        in_last = None
        for c in group_cols:
            m = pdf[c].to_numpy() == last[c]
            in_last = m if in_last is None else in_last & m
        carry = pdf[in_last]
        done = pdf[~in_last]
        if len(done):
            yield fn(done)
    if carry is not None and len(carry):
        yield fn(carry)


def apply_to_windows(df: DataFrame, group_cols: list[str], fn: Callable[["object"], "object"],
                     schema: StructType, num_partitions: int | None = None) -> DataFrame:
    """Run ``fn`` over pandas frames made of whole groups of ``group_cols``.

    ``fn`` gets a frame holding every row of each group it sees (never part
    of a group) and returns result rows matching ``schema``.  Group columns
    must not be null.  Without ``num_partitions`` adaptive execution sizes
    the hash partitions (merging whole partitions keeps groups whole).
    """
    if num_partitions:
        staged = df.repartition(num_partitions, *group_cols)
    else:
        staged = df.repartition(*group_cols)
    staged = staged.sortWithinPartitions(*group_cols)
    cols = list(group_cols)

    def run(batches):
        return _whole_groups(batches, cols, fn)

    return staged.mapInPandas(run, schema)


def keyed_fold(df: DataFrame, key: str, order: list[str], fold: Callable[[object, object], object],
               value_col: str, out_col: str, schema: StructType) -> DataFrame:
    """Emit, for every row, ``fold`` applied to the key's values so far, in
    ``order`` - an arbitrary reduce ``(acc, value) -> acc``.

    Rows are hash-partitioned by key and sorted by (key, order), then streamed
    through ``mapInPandas``; the running accumulator is carried from row to
    row and across Arrow batches.  A fold that is not associative cannot be
    split, so a hot key's rows are folded by one task; associative
    aggregates should use :func:`eventide.operators.prefix.running` instead.
    ``schema`` is the input schema plus ``out_col``.  Null keys form one group.
    """
    staged = df.repartition(key).sortWithinPartitions(key, *order)
    cols = list(df.columns)

    def run(batches):
        import pandas as pd

        current = object()
        acc = None
        for pdf in batches:
            out = []
            values = pdf[value_col].astype(object).where(pdf[value_col].notna(), None).tolist()
            keys = pdf[key].astype(object).where(pdf[key].notna(), None).tolist()
            for k, v in zip(keys, values):
                same = (k == current) or (k is None and current is None)
                acc = fold(acc, v) if same else v
                current = k
                out.append(acc)
            res = pdf[cols].copy()
            res[out_col] = pd.Series(out, index=pdf.index, dtype="object")
            yield res

    return staged.mapInPandas(run, schema)
