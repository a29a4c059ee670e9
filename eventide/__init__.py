"""eventide: clickstream and event-time analytics as plain Spark DataFrame jobs.

The package is organised by role:

- ``sources``   readers for the click tables (batch and streaming), the Kafka
                frame and the synthetic click generator;
- ``functions`` column expressions shared by many jobs (window arithmetic,
                Java-style string splitting, strict number parsing);
- ``operators`` DataFrame -> DataFrame building blocks: rolling aggregates,
                event-time windows, top-N, joins, watermarks, partitioning;
- ``streaming`` Structured Streaming forms of the jobs, with checkpoints;
- ``plans``     the runnable jobs: each takes ``(spark, data_dir)``, reads the
                tables it needs and returns its result DataFrame.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
