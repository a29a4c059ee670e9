"""Run one job from the command line or ``spark-submit``.

    spark-submit --py-files eventide.zip eventide/__main__.py window_top_n /data/clicks /out/top
    python -m eventide --list

The job reads its tables from the data folder and its result is written as
Parquet to the output folder.  A folder that holds a finished result is left as it is
(exit code 0), so a scheduler can repeat the command; any other existing folder is
refused (exit code 1).
Session settings come from ``spark-submit``/``spark-defaults``; set
``spark.checkpoint.dir`` to a shared folder for jobs that write or stream.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def main(argv: list[str] | None = None) -> int:
    from eventide.jobs import JOBS

    parser = argparse.ArgumentParser(prog="eventide", description="Run one eventide job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS or not args.data_dir or not args.output:
        parser.error("need a known job, a data folder and an output folder")

    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    if is_finished(spark, args.output):
        print(f"{args.job}: {args.output} is already complete")
        return 0
    result = JOBS[args.job](spark, args.data_dir)
    try:
        result.write.parquet(args.output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        print(f"{args.job}: {args.output} exists and holds no finished result; nothing was written")
        return 1
    print(f"{args.job}: written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
