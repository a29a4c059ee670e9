"""Ranked lexical search for a set of queries over a whole corpus.

Only the queries' own terms can add to a score, so a document comes down to its bag: how
often it has each of those terms, and a measure of its length.  Documents with the same
bag have the same score for every query.  They are grouped by a hash of the bag and the
bag itself; one score is worked out for each group, and its documents take their places
by ascending id.

A place among the ``k`` best is never taken by more than the ``k`` smallest ids of a
group, so a bag that very many documents share costs no more than others: each task
drops the rest before anything is shuffled.

Scores are whole numbers, so they don't depend on the order in which terms are added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.text import split_words
from eventide.runtime import run_folder, ship_package

BEST = 10
# How far a long text lowers the score, in percent.
LENGTH_SHARE = 75
# Most characters of queries in one pass over the documents; their terms take about ten
# times as many bytes in every task.
PART_CHARS = 4_000_000

_BAG = "struct<n_terms:bigint,terms:array<int>,times:array<int>>"


def count_terms(vocabulary: dict[bytes, int]):
    """A column function: the number of terms of a text, and how often it has each term
    of ``vocabulary``."""

    @F.arrow_udf(_BAG)
    def bag(texts: pa.Array) -> pa.Array:
        sizes, terms, times = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text in texts:
            words = split_words(text.as_py())
            sizes.append(len(words))
            found = np.unique(np.array([n for n in map(vocabulary.get, words) if n is not None], dtype=np.int64), return_counts=True)
            terms.append(found[0])
            times.append(found[1])
        offsets = pa.array(np.cumsum([len(t) for t in terms]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values), pa.int32())) for values in (terms, times)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], names=["n_terms", "terms", "times"])

    return bag


def first_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0; the first of equal ones win."""
    if len(scores) > k:
        least = max(1, np.partition(scores, -k)[-k])
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        return np.concatenate([above, equal[:k - len(above)]])
    return np.flatnonzero(scores > 0)


def score_groups(queries: list[tuple[object, dict[int, int]]], k: int, schema: pa.Schema):
    """Score groups of equal documents for every query; gives the best documents of each
    batch.  ``queries`` has the weight of each term."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            members = batch["members"]
            firsts = pc.list_element(members, 0).field("doc_id")
            batch = batch.take(pc.sort_indices(firsts))         # nulls last
            members, bags = batch["members"], batch["terms"]
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(bags).to_numpy(zero_copy_only=False))
            terms, times = (c.flatten().to_numpy().astype(np.int64) for c in (bags, batch["times"]))
            gain = 1_000_000_000 * times // (1000 * times + 8 * batch["length"].to_numpy()[owner])
            order = np.argsort(terms, kind="stable")
            terms, owner, gain = terms[order], owner[order], gain[order]
            rows = []
            for query, weights in queries:
                total = np.zeros(batch.num_rows, dtype=np.int64)
                wanted = np.fromiter(weights, dtype=np.int64, count=len(weights))
                for weight, low, high in zip(weights.values(), np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, "right"), strict=True):
                    total[owner[low:high]] += weight * gain[low:high]
                for place in first_best(total, k).tolist():
                    rows += [{"item_id": query, "score": int(total[place]), "doc_id": m["doc_id"]} for m in members[place].as_py()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return score


def _rank_part(docs: DataFrame, queries: list[tuple[object, list[bytes]]], item_type: StructType, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: n for n, t in enumerate(sorted({t for _, terms in queries for t in terms}))}
    folder = run_folder(spark, "search")
    docs.select("doc_id", count_terms(vocabulary)("text").alias("bag")).select("doc_id", "bag.*").write.parquet(folder)
    bags = spark.read.parquet(folder)

    texts, words = bags.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    held_by = {r.term: r.n for r in bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    rarity = {t: math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for t, n in held_by.items()}
    known = [(query, Counter(vocabulary[t] for t in terms)) for query, terms in queries]
    weights = [(query, {t: n * rarity[t] for t, n in sorted(terms.items()) if rarity.get(t)}) for query, terms in known]

    # The hash comes first, so that rows are sorted by one number and bags are compared
    # only where it is equal.
    length = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n_terms * {texts}L) div {words or 1}L")
    group = ["hash", "length", "terms", "times"]
    rows = bags.where(F.size("terms") > 0).withColumn("length", length).withColumn("hash", F.xxhash64("length", "terms", "times"))
    smallest = Window.partitionBy(*group).orderBy(F.col("doc_id").asc_nulls_last())
    groups = (rows.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k)
              .groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members")))
    found = StructType([*item_type, *StructType.fromDDL("score long"), docs.schema["doc_id"]])
    from pyspark.sql.pandas.types import to_arrow_schema

    return groups.select("length", "terms", "times", "members").mapInArrow(score_groups(weights, k, to_arrow_schema(found)), found)


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", k: int = BEST, part_chars: int = PART_CHARS) -> DataFrame:
    """For each item the ``k`` documents with the highest scores above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z are
    lower-cased.  Equal scores rank by ascending id, null ids last.  Null and empty texts
    have no terms, and items without a document have no rows.  Repeated documents are
    ranked each.  Items with the same id are one query with the terms of all their texts;
    repeated rows of an item count once.  Other columns are left out, whatever their names."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("text")).where("text is not null").distinct()
    parts = 1 + items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // part_chars
    found = None
    for part in range(parts):
        queries: dict[object, list[bytes]] = {}
        for query, words in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            queries.setdefault(query, []).extend(split_words(bytes(words)))
        ranked = _rank_part(docs, list(queries.items()), StructType([items.schema["item_id"]]), k)
        found = ranked if found is None else found.unionByName(ranked)
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    ship_package(spark)
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
