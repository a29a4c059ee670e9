"""Line deduplication with a suffix array over line numbers.

Documents are read as sequences of lines.  A run of lines is a copy if the same run
occurs earlier in the corpus.  Copies are deleted, from a single line up.

1. Every line that occurs more than once gets a number; lines that occur once end
   any repeated run.
2. Prefix doubling ranks the suffixes of all documents: ranks by the first 2n lines
   follow from pairs of ranks by n lines, sorted in parallel.  Suffixes whose first lines
   occur nowhere else leave, and doubling ends when none is left.
3. Suffixes with the same rank are neighbours in the suffix array, an interval with a
   common prefix of n lines.  All but the earliest start a copy of it.
4. Copies that go on side by side with the place where they first stood are one run.

A run of any length is found whole: two prefixes of the largest power of two lines
that fit into it, one at its start and one at its end, overlap or touch.

Frequent lines and runs are counted before they are shuffled, and ranks are joined
back, so no task holds all places of a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import KEY, WORD, content_key


def place() -> Column:
    """Where a line stands, in corpus order."""
    return F.struct(F.col("id").isNull().alias("no_id"), "id", *KEY, "at", "line")


def rank_repeated(rows: DataFrame, a: str, b: str) -> DataFrame:
    """``a``, ``b``, ``new_rank`` and the ``earliest`` place for the pairs that occur more than once,
    ranked in order.  Each task numbers its range; the ranges' sizes, one row per task,
    give the offsets."""
    pairs = rows.groupBy(a, b).agg(F.count("*").alias("_n"), F.min(place()).alias("earliest")).where("_n > 1").drop("_n")
    number = F.monotonically_increasing_id()
    ranges = pairs.orderBy(a, b).select(a, b, "earliest", F.shiftright(number, 33).alias("_range"),
                                        number.bitwiseAND(F.lit(2**33 - 1)).alias("_at")).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy("_range").agg(F.count("*").alias("_size"))
               .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    return ranges.join(offsets, "_range").select(a, b, "earliest", (F.col("_offset") + F.col("_at")).alias("new_rank"))


def number_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that contain a word and occur more than once: the document's id and keys,
    ``at`` (place among the document's lines with words), ``line`` (place among all
    its lines), the line's number ``rank`` and where it stands first.  Rows equal in id
    and text count once."""
    lines = F.transform(F.split(F.col(text), "\n"), lambda line, i: F.struct(
        i.alias("line"), F.xxhash64(F.lit(1), line).alias("hash1"), F.xxhash64(F.lit(2), line).alias("hash2"),
        line.rlike(WORD).alias("words")))
    rows = (docs.select(F.col(doc_id).alias("id"), *content_key(doc_id, text), F.filter(lines, lambda x: x["words"]).alias("lines"))
            .groupBy(*KEY).agg(F.first("id").alias("id"), F.first("lines").alias("lines"))
            .select("id", *KEY, F.posexplode("lines").alias("at", "_line"))
            .select("id", *KEY, "at", "_line.line", "_line.hash1", "_line.hash2").checkpoint())
    return rows.join(rank_repeated(rows, "hash1", "hash2"), ["hash1", "hash2"]).drop("hash1", "hash2").withColumnRenamed("new_rank", "rank")


def find_copies(lines: DataFrame) -> DataFrame:
    """For suffixes whose first lines stand elsewhere before: the document's keys, ``at``,
    ``line``, ``size`` (how many lines, a power of two), ``end`` (the last of them) and their
    ``source``.  A suffix has a row for each size."""
    size, found = 1, None
    tied = lines.withColumn("end", F.col("line"))
    while True:
        ahead = Window.partitionBy(*KEY).orderBy("at").rangeBetween(size, size)
        rows = (tied.withColumn("source", F.when(F.col("earliest") < place(), F.col("earliest")))
                .withColumn("_next", F.first(F.struct("rank", "end")).over(ahead))
                .select("id", *KEY, "at", "line", "end", "rank", "source", F.col("_next.rank").alias("next_rank"), F.col("_next.end").alias("next_end"))
                .checkpoint())
        copies = rows.where("source is not null").select(*KEY, "at", "line", "end", "source", F.lit(size).alias("size"))
        found = copies if found is None else found.unionByName(copies)
        longer = rows.where("next_rank is not null")
        if longer.isEmpty():
            return found
        tied = (longer.drop("source").join(rank_repeated(longer, "rank", "next_rank"), ["rank", "next_rank"])
                .select("id", *KEY, "at", "line", F.col("next_end").alias("end"), F.col("new_rank").alias("rank"), "earliest"))
        size *= 2


def join_copies(copies: DataFrame) -> DataFrame:
    """Runs of copied lines: the document's keys, ``first`` and ``last`` line, the number of
    ``lines`` with words and the place ``source`` where the run stood first.  Runs inside
    others are left out."""
    of = ["source._key1", "source._key2"]
    longest = F.row_number().over(Window.partitionBy(*KEY, "at").orderBy(F.desc("size")))
    rows = (copies.withColumn("_longest", longest).where("_longest = 1")
            .withColumns({"_of1": F.col(of[0]), "_of2": F.col(of[1]), "_shift": F.col("source.at") - F.col("at"), "to": F.col("at") + F.col("size")}))
    side = ["_of1", "_of2", "_shift"]
    inside = Window.partitionBy(*KEY, *side).orderBy("at")
    reached = F.max("to").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    runs = (rows.withColumn("_opens", F.when(reached >= F.col("at"), 0).otherwise(1)).withColumn("_run", F.sum("_opens").over(inside))
            .groupBy(*KEY, *side, "_run").agg(F.min("line").alias("first"), F.max("end").alias("last"), F.min("source").alias("source"),
                                              (F.max("to") - F.min("at")).alias("lines")))
    before = Window.partitionBy(*KEY).orderBy("first", F.desc("last"), "source").rowsBetween(Window.unboundedPreceding, -1)
    return (runs.withColumn("_covered", F.max("last").over(before)).where("_covered is null or last > _covered")
            .select(*KEY, "first", "last", "lines", "source"))


def collect_runs(runs: DataFrame) -> DataFrame:
    """Per document its runs, and the sorted, disjoint stretches of lines that they cover."""
    inside = Window.partitionBy(*KEY).orderBy("first", "last")
    reached = F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    run = F.struct(F.col("first").alias("line"), "lines", F.col("source.id").alias("from_id"), F.col("source.line").alias("from_line"))
    return (runs.withColumn("_opens", F.when(reached >= F.col("first"), 0).otherwise(1)).withColumn("_stretch", F.sum("_opens").over(inside))
            .groupBy(*KEY, "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(run).alias("runs"))
            .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("_gone"),
                               F.array_sort(F.flatten(F.collect_list("runs"))).alias("_runs")))


def _left(lines: Column, gone: Column) -> Column:
    """``lines`` without the stretches in ``gone``."""
    after = F.concat(F.array(F.lit(0)), F.transform(gone, lambda g: g["last"] + 1))
    until = F.concat(F.transform(gone, lambda g: g["first"]), F.array(F.size(lines)))
    return F.flatten(F.zip_with(after, until, lambda a, u: F.slice(lines, a + 1, u - a)))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated runs of lines deleted from ``text``, the number
    ``lines_removed``, and ``runs_removed``: where each run began (``line``, from 0), how many
    ``lines`` with words it had, and where it stood first (``from_id``, ``from_line``); a line
    repeated over and over gives overlapping runs.  Existing columns of these names are replaced.

    Earlier means a smaller id (null last), then an earlier line.  Lines must be equal
    byte for byte; lines without words never start or end a run and go with the run
    around them.  Null and empty texts stay as they are.  Rows equal in id and text
    count as one document, and each gets its result.
    """
    gone = collect_runs(join_copies(find_copies(number_lines(docs, doc_id, text)))).select(*[F.col(k).alias(f"_of{k}") for k in KEY], "_gone", "_runs")
    key1, key2 = content_key(doc_id, text)
    kept = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(_left(F.split(F.col(text), "\n"), F.col("_gone")), "\n"))
    removed = F.aggregate("_gone", F.lit(0), lambda n, g: n + g["last"] - g["first"] + 1)
    runs = F.coalesce(F.col("_runs"), F.array().cast(gone.schema["_runs"].dataType))
    return (docs.join(gone, (key1 == F.col("_of_key1")) & (key2 == F.col("_of_key2")), "left")
            .withColumns({text: kept, "lines_removed": F.coalesce(removed, F.lit(0)), "runs_removed": runs}).drop("_of_key1", "_of_key2", "_gone", "_runs"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's id, the text that is left, and the lines and runs that were removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
