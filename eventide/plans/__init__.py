"""Runnable jobs.  Each job takes ``(spark, data_dir)`` - the folder holding
the ``<table>.parquet`` files - reads what it needs and returns its result.

Jobs that must write tables (curated clicks, quarantines, labelled sinks,
streaming sinks) write under ``spark.checkpoint.dir`` and return what they
wrote, read back.  SQL constants named ``*_SQL`` state the same result in
portable SQL over the raw tables; the test suite checks each job against its
statement with DuckDB.
"""
