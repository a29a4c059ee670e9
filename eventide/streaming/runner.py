"""Starting bounded runs of streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, however long it takes, then stop
    (``availableNow``).  Raises if the query fails.  Running again with the same
    checkpoint continues after the last committed micro-batch."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return query
