"""From raw documents to a training mix.

Each stage takes all documents that the one before kept:

1. toxic documents are dropped;
2. later copies of repeated lines are deleted, and documents of which nothing is left;
3. one document of each group of near duplicates stays;
4. documents with passages of benchmark items are dropped;
5. the rest is mixed by source and put in training order.

``run`` applies them to the documents of a folder.  Between stages the documents are
written under the session's shared checkpoint folder, so a lost executor repeats the
tasks of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontaminate import benchmark_hits
from eventide.llm.lines import remove_repeated_lines
from eventide.llm.mixing import order_for_training
from eventide.llm.simhash import keep_one_of_each
from eventide.llm.text import WORD
from eventide.llm.toxicity import TOXIC, rate_toxicity, severity_grades
from eventide.runtime import run_folder, ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't rated toxic by a model fitted on ``labels``."""
    ship_package(spark)
    grades = severity_grades(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rate_toxicity(docs, grades).where(F.col("toxicity.toxic_chance") < TOXIC).select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of lines; those that lost every word go."""
    left = remove_repeated_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(WORD))
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    ship_package(spark)
    return keep_one_of_each(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    ship_package(spark)
    found = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("benchmark_hits.spans") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix uses them."""
    return order_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
