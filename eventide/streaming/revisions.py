"""Results that late rows can still change.

A key keeps its rows in the checkpoint, as whole numbers.  New rows are put among them,
wherever they belong in time, and the key's results are worked out again.  Only what
differs from the results given before is emitted: new and changed rows, and rows that no
longer hold (``_gone``).  A table that is merged by key thus has each result once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from eventide.operators.upsert import GONE

# Rows of a key and its watermark in; rows to keep, results, and when to look again out.
Work = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray, int | None]]

STATE = "rows binary, shown binary"


def mark_timed(stream: DataFrame) -> DataFrame:
    """A stream with an always null column ``time`` that stands for its watermarked one.  Timers
    follow the watermark, but no row is dropped for being behind it."""
    return stream.select("*", F.lit(None).cast("timestamp").alias("time", metadata={"spark.watermarkDelayMs": 0}))


def _items(rows: np.ndarray) -> np.ndarray:
    """Each row as one value that can be looked up."""
    return np.ascontiguousarray(rows).view([("", rows.dtype)] * rows.shape[1]).ravel()


def revised(stream: DataFrame, keys: list[str], inputs: list[str], outputs: list[str], work: Work) -> DataFrame:
    """Changes of the results of each key: its ``keys``, the ``outputs`` and ``_gone``.

    ``inputs`` and ``outputs`` are whole numbers, never null, and the first output tells a
    key's results apart.  If ``stream`` has a watermark, a key is looked at again when
    the watermark passes the time that ``work`` names."""
    timed = any("spark.watermarkDelayMs" in f.metadata for f in stream.schema)

    def fold(key, chunks, state) -> Iterator["object"]:
        import pandas as pd

        old, shown = (np.frombuffer(b, np.int64) for b in (state.get if state.exists else (b"", b"")))
        old, shown = old.reshape(-1, len(inputs)), shown.reshape(-1, len(outputs))
        new = [np.stack([chunk[c].to_numpy(np.int64) for c in inputs], axis=1) for chunk in chunks if len(chunk)]
        watermark = state.getCurrentWatermarkMs() if timed else 0
        rows, results, due = work(np.concatenate([old, *new]), watermark)
        state.update((rows.astype(np.int64).tobytes(), results.astype(np.int64).tobytes()))
        if due is not None:
            state.setTimeoutTimestamp(max(due, watermark + 1))
        changed, gone = results, shown
        if len(shown):
            changed = results[~np.isin(_items(results), _items(shown))]
            gone = shown[~np.isin(shown[:, 0], results[:, 0])]
        if count := len(changed) + len(gone):
            # Made at once: with many small keys, each further step on a frame costs more than the work.
            found = dict(zip(outputs, np.concatenate([changed, gone]).T, strict=True))
            yield pd.DataFrame(dict(zip(keys, key, strict=True)) | found | {GONE: np.arange(count) >= len(changed)})

    schema = StructType([*(stream.schema[k] for k in keys), *StructType.fromDDL(", ".join(f"{c} long" for c in outputs) + f", {GONE} boolean")])
    return stream.groupBy(*keys).applyInPandasWithState(
        fold, schema, STATE, "update", GroupStateTimeout.EventTimeTimeout if timed else GroupStateTimeout.NoTimeout)


def join_sessions(gap_ms: int) -> Work:
    """Rows are stretches of activity: first time, last time, number of clicks.  Those at most
    ``gap_ms`` apart become one session; it is kept in place of them."""
    def work(rows: np.ndarray, _: int):
        first, last, clicks = rows[np.argsort(rows[:, 0])].T
        reached = np.maximum.accumulate(last)
        opens = np.flatnonzero(np.append(True, first[1:] - reached[:-1] > gap_ms))
        kept = np.stack([first[opens], np.maximum.reduceat(last, opens), np.add.reduceat(clicks, opens)], axis=1)
        return kept, kept + np.array([0, gap_ms, 0]), None

    return work


def add_up(rows: DataFrame, keys: list[str], totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows added up by key within each batch that a task reads, before anything is
    shuffled, so that a busy key sends few rows.  ``totals`` names for each result a column
    of whole numbers and what to do with it (``sum``, ``count``, ``min`` or ``max``)."""
    def combine(batches: Iterator["object"]) -> Iterator["object"]:
        import pyarrow as pa

        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(keys).aggregate(list(totals.values()))
            yield from sums.select([*keys, *("_".join(t) for t in totals.values())]).rename_columns([*keys, *totals]).to_batches()

    return rows.mapInArrow(combine, StructType([*(rows.schema[k] for k in keys), *StructType.fromDDL(", ".join(f"{t} long" for t in totals))]))


def activity(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Clicks as stretches of activity: ``first``, ``last`` and number of ``clicks`` by user and gap
    of time."""
    timed = clicks.select("user_name", "ts_ms", F.floor(F.col("ts_ms") / gap_ms).alias("slot")).dropna()
    return add_up(timed, ["user_name", "slot"], {"first": ("ts_ms", "min"), "last": ("ts_ms", "max"), "clicks": ("ts_ms", "count")}).drop("slot")
