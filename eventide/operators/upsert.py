"""Parquet tables merged by key, which write only what changed.

A table is split into slots: by a hash of its keys, or by a column such as the hour of a
window.  An upsert writes the changed rows alone, as one more part of the slots they belong
to.  Readers take, of each key, the rows of its newest version.  A new part is merged with
the parts before it that aren't larger.  So a slot has few parts, each larger than all newer
ones together, and a row is rewritten only as often as its slot doubles.

Each finished version has a list of the parts that are current, and readers take the
newest list.  Writing version ``n`` again (for example when a streaming micro-batch is
replayed after a restart) finds the finished version and keeps it.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# Slots of a table that is split by a hash of its keys.
SLOTS = 64
# Optional column of updates: true removes the key.
GONE = "_gone"

_SLOT, _VERSION = "_slot", "_version"
_PARTS = "slot long, folder string, rows long, attempt string"


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Versions that were finished or at least begun, newest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/versions")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    return sorted((int(f.getPath().getName()) for f in found), reverse=True)


def _parts(spark: SparkSession, table_dir: str, version: int) -> list[Row]:
    """Current parts as of a version, oldest first in each slot; none if it wasn't
    finished."""
    try:
        rows = spark.read.schema(_PARTS).parquet(f"{table_dir}/versions/{version}").collect()
    except AnalysisException:
        return []
    attempt = min((r.attempt for r in rows), default=None)
    return [r for r in rows if r.attempt == attempt]


def _newest(spark: SparkSession, table_dir: str, before: int | None) -> tuple[int | None, list[Row]]:
    for version in versions(spark, table_dir):
        if before is None or version < before:
            if parts := _parts(spark, table_dir, version):
                return version, [p for p in parts if p.folder]
    return None, []


def current_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest finished version (strictly older than ``before`` if given)."""
    return _newest(spark, table_dir, before)[0]


def _read_parts(spark: SparkSession, table_dir: str, parts: list[Row], keys: list[str]) -> DataFrame:
    """Of each key, the rows of its newest version."""
    rows = spark.read.parquet(*sorted({f"{table_dir}/{p.folder}" for p in parts}))
    if len({p.slot for p in parts}) == len(parts):
        return rows
    newest = F.max(_VERSION).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col(_VERSION) == F.col("_newest")).drop("_newest")


def read_current(spark: SparkSession, table_dir: str, keys: list[str], before: int | None = None,
                 slots: list[int] | None = None) -> DataFrame | None:
    """The rows of :func:`current_version`, of the given slots only if there are any;
    None if there is nothing to read."""
    parts = [p for p in _newest(spark, table_dir, before)[1] if slots is None or p.slot in slots]
    return _read_parts(spark, table_dir, parts, keys).where(f"not {GONE}").drop(GONE, _VERSION) if parts else None


def _write(rows: DataFrame, table_dir: str) -> dict[int, Row]:
    """Write rows split by slot; gives the new part of each slot."""
    folder = f"data/{uuid.uuid4().hex}"
    rows.hint("rebalance", F.col(_SLOT)).write.partitionBy(_SLOT).parquet(f"{table_dir}/{folder}")
    try:
        sizes = rows.sparkSession.read.parquet(f"{table_dir}/{folder}").groupBy(F.col(_SLOT).cast("long")).count().collect()
    except AnalysisException:       # no rows, no files
        return {}
    return {slot: Row(slot=slot, folder=f"{folder}/{_SLOT}={slot}", rows=n, attempt="") for slot, n in sizes}


def upsert(spark: SparkSession, updates: DataFrame, table_dir: str, keys: list[str], version: int | None = None,
           slot: Column | None = None) -> int:
    """Replace all rows of the keys in ``updates`` by the rows given for them; returns the
    version number.  Keys compare null-safely.  A true ``_gone`` removes the key.

    ``slot`` is a whole number that depends on the keys alone; rows that change together
    should share it."""
    if version is None:
        version = (current_version(spark, table_dir) or 0) + 1 if versions(spark, table_dir) else 0
    elif _parts(spark, table_dir, version):
        return version
    parts = {}
    for part in _newest(spark, table_dir, version)[1]:
        parts.setdefault(part.slot, []).append(part)
    if GONE not in updates.columns:
        updates = updates.withColumn(GONE, F.lit(False))
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)) if slot is None else slot
    added = _write(updates.withColumns({_SLOT: slot.cast("long"), _VERSION: F.lit(version).cast("long")}), table_dir)

    merging: dict[int, int] = {}        # slot to the first of its parts that are merged
    for number, part in added.items():
        of = parts.setdefault(number, [])
        of.append(part)
        first, size = len(of) - 1, part.rows
        while first and of[first - 1].rows <= size:
            first -= 1
            size += of[first].rows
        if first < len(of) - 1:
            merging[number] = first
    if merging:
        rows = _read_parts(spark, table_dir, [p for number, first in merging.items() for p in parts[number][first:]], keys)
        rows = rows.withColumn(_SLOT, slot.cast("long"))
        # What was removed must stay known as long as an older part may hold it.
        rows = rows.where(~F.col(GONE) | F.col(_SLOT).isin([number for number, first in merging.items() if first]))
        merged = _write(rows, table_dir)
        for number, first in merging.items():
            parts[number][first:] = [merged[number]] if number in merged else []

    attempt = uuid.uuid4().hex
    # A version without any part still has a row, which says that it is finished.
    current = [(p.slot, p.folder, p.rows, attempt) for of in parts.values() for p in of] or [(None, None, None, attempt)]
    spark.createDataFrame(current, _PARTS).coalesce(1).write.mode("append").parquet(f"{table_dir}/versions/{version}")
    return version
