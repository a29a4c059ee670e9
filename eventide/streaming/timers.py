"""Keyed state with event-time timers (``transformWithStateInPandas``).

:class:`WindowBuffer` buffers url counts of sliding windows under their window end.  State
is keyed by a coarse bucket of window ends, so a micro-batch makes one Python call per
bucket rather than per window.  A timer waits for the earliest buffered window end.  When
it fires, every buffered window whose end the watermark has passed is released and
removed from the buffer, and a timer is set for the earliest window left.
"""

from __future__ import annotations

from typing import Iterator

from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

RELEASED = StructType([StructField("window_end_ms", LongType()), StructField("url", StringType()), StructField("views", LongType())])


class WindowBuffer(StatefulProcessor):
    """Buffer url counts (``window_end_ms``, ``url``, ``views``) and release each window's once event
    time passes its end."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("url_counts", RELEASED)

    def handleInputRows(self, key, rows, timerValues) -> Iterator["object"]:
        import pandas as pd

        counts = pd.concat([pdf[RELEASED.names] for pdf in rows]).groupby(["window_end_ms", "url"])["views"].sum()
        if len(counts):
            self.buffer.appendList([(int(end), url, int(n)) for (end, url), n in counts.items()])
            self.handle.registerTimer(int(counts.index[0][0]))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator["object"]:
        import pandas as pd

        passed = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        counts = pd.DataFrame(list(self.buffer.get()), columns=RELEASED.names)
        due = counts["window_end_ms"] <= passed
        if not due.any():
            return
        self.buffer.clear()
        later = counts[~due]
        if len(later):
            self.buffer.put([(int(end), url, int(n)) for end, url, n in later.itertuples(index=False)])
            self.handle.registerTimer(int(later["window_end_ms"].min()))
        yield counts[due].groupby(["window_end_ms", "url"], as_index=False)["views"].sum()

    def close(self) -> None:
        pass
