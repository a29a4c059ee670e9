"""Functions that tag rows with the watermark in force (``applyInPandasWithState``)."""

from __future__ import annotations

from typing import Iterator

from pyspark.sql.types import LongType, StringType, StructField, StructType

WATERMARK_TAG_OUT = StructType([StructField("seq", LongType()), StructField("input_name", StringType()),
                                StructField("ts_ms", LongType()), StructField("watermark_ms", LongType())])


def tag_watermark(key, chunks, state) -> Iterator["object"]:
    """Tag each row with the event-time watermark of the micro-batch that
    processes it (the minimum over all watermarked inputs)."""
    import pandas as pd

    wm = state.getCurrentWatermarkMs()
    for pdf in chunks:
        out = pdf[["seq", "input_name", "ts_ms"]].copy()
        out["watermark_ms"] = wm if wm and wm > 0 else None
        out["watermark_ms"] = out["watermark_ms"].astype("Int64")
        yield out


LATE_TAG_OUT = StructType([StructField("seq", LongType()), StructField("user_name", StringType()),
                           StructField("url", StringType()), StructField("ts_ms", LongType()),
                           StructField("window_start_ms", LongType()), StructField("watermark_ms", LongType()),
                           StructField("late", StringType())])


def make_late_tagger(size_ms: int, grace_ms: int):
    """Tag rows whose window (plus grace) had closed under the watermark in
    force when their micro-batch ran."""

    def tag(key, chunks, state):
        import pandas as pd

        wm = state.getCurrentWatermarkMs()
        for pdf in chunks:
            out = pdf[["seq", "user_name", "url", "ts_ms"]].copy()
            ws = out["ts_ms"] - (out["ts_ms"] % size_ms)
            out["window_start_ms"] = ws.astype("int64")
            has_wm = wm is not None and wm > 0
            out["watermark_ms"] = pd.array([wm if has_wm else None] * len(out), dtype="Int64")
            late = (ws + size_ms + grace_ms - 1 <= wm) if has_wm else pd.Series(False, index=out.index)
            out["late"] = late.map({True: "late", False: "on_time"})
            yield out

    return tag
