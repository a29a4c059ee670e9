"""The real-time warehouse equals a batch count, whatever comes late, twice or after a restart."""

import os
import tempfile

import pytest

from eventide.runtime import read_written
from eventide.streaming import warehouse
from tests.conftest import assert_same_rows, data_root
from tests.test_streaming import _kafka_expected, _release, _split_by_seq


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_matches_sql(spark, folder):
    data = os.path.join(data_root(), folder)
    assert_same_rows(warehouse.realtime_warehouse(spark, data), warehouse.REALTIME_WAREHOUSE_SQL, data)


def test_late_hours_restart_and_redelivery(spark, sf001):
    """Messages come partition by partition, so each micro-batch holds hours that earlier ones
    have counted, and first visits move back; one file is delivered again under a new name."""
    files = _split_by_seq(spark, sf001, "kafka_messages", 3)
    live, out = tempfile.mkdtemp(prefix="eventide-live-"), tempfile.mkdtemp(prefix="eventide-out-")
    for table in ("user_profiles", "page_catalog"):
        os.symlink(f"{sf001}/{table}.parquet", f"{live}/{table}.parquet")
    _release(files, 1, live, "kafka_messages")
    warehouse.realtime_warehouse(spark, live, out_dir=out)
    _release([*files, files[0]], 4, live, "kafka_messages")
    summary = warehouse.realtime_warehouse(spark, live, out_dir=out, max_files_per_trigger=1)
    assert_same_rows(summary, warehouse.REALTIME_WAREHOUSE_SQL, sf001)

    messages = _kafka_expected(sf001, strict=True)
    details = read_written(spark, f"{out}/details", "topic string, partition int, offset long, user_name string, category string")
    rejected = read_written(spark, f"{out}/quarantine", "topic string, partition int, offset long, value binary")
    assert details.count() == sum(m[3] for m in messages) == summary.groupBy().sum("views").first()[0]
    assert rejected.count() == len(messages) - details.count() and rejected.where("value is not null").count() > 0
    assert summary.groupBy().sum("new_users").first()[0] == details.select("user_name").distinct().count()
