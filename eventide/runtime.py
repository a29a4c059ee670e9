"""Session-level helpers: where jobs may write, and worker imports.

Jobs that write tables or streaming checkpoints put them under the shared
folder named by ``spark.checkpoint.dir``; on a cluster that folder is on a
shared file system, so executors lost mid-job never lose state that another
executor needs.  The helpers here never delete anything.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    The folder comes from ``spark.checkpoint.dir`` (or the one set through
    ``SparkContext.setCheckpointDir``).  A job that needs to write state refuses
    to run without it rather than guessing a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running this job")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``eventide`` importable in Python workers (pandas UDFs, state).

    The package is zipped once per session next to the checkpoint root and
    added with ``addPyFile``, which copies it to every executor.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        # Non-local checkpoint roots cannot hold the zip; rely on the
        # cluster's own deployment of the package (spark-submit --py-files).
        _SHIPPED.add(key)
        return
    out_dir = os.path.join(root, "eventide", "_pyfiles", uuid.uuid4().hex)
    os.makedirs(out_dir, exist_ok=True)
    zip_path = os.path.join(out_dir, "eventide.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, arc)
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(key)


_PUBLISHED = "part string, folder string"


def published(spark: SparkSession, table: str, part: object = None) -> dict[str, str]:
    """Folder of each finished part of ``table``, or of one part alone."""
    try:
        rows = (spark.read.schema(_PUBLISHED).parquet(f"{table}/published/{'*' if part is None else f'part-{part}'}")
                .groupBy("part").agg(F.min("folder")).collect())
    except AnalysisException:       # nothing was published yet
        return {}
    return {part: folder for part, folder in rows}


def write_once(df: DataFrame, table: str, partition_by: list[str] | None = None, part: object = "") -> bool:
    """Write ``df`` as the given part of ``table`` unless that part is finished;
    returns whether it wrote.

    Each attempt writes to a folder of its own.  When it is complete, one row in the
    table's list of published folders makes it visible to :func:`read_written`, so
    what a stopped attempt leaves behind is never read, whether or not the cluster
    writes success markers.  Nothing is deleted.  Streaming sinks pass the micro-batch
    number as ``part``: a replayed micro-batch finds its part and keeps it.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    if published(spark, table, part):
        return False
    folder = f"{table}/data/{uuid.uuid4().hex}"
    df.write.partitionBy(*(partition_by or [])).parquet(folder)
    spark.createDataFrame([(str(part), folder)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{table}/published/part-{part}")
    return True


def read_written(spark: SparkSession, table: str, schema: StructType | str, but: object = None, only: object = None) -> DataFrame:
    """All finished parts of ``table``, ``but`` one or ``only`` one if given; no rows if there
    are none."""
    folders = [folder for part, folder in sorted(published(spark, table.rstrip("/"), only).items()) if part != str(but)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
