"""Mix sources to target weights along a training curriculum.

Every source has a weight that changes over training: a line from its first to
its last value.  The integral over training, against that of all sources, is its
share of the mix.  Cumulated word demand of a source rises with time, so each
document - they are drawn in random but repeatable order - has a moment at which
the demand reaches it.  That moment, the inverse of the cumulated demand, is the
document's training position, and sorting by it gives the order of training.

A source may hold a third of all documents.  Cumulated sizes are therefore taken
in slices of bounded size: within a slice by a window, between slices from their
totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import KEY, content_key, count_words

# (first, last) weight over training; the means are 3, 1 and 2.
CURRICULUM = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
# Words of the mix for each word of the input, and most uses of a document.
BUDGET = 1.5
MAX_REPEATS = 2
# Documents in one slice of a source, on average.
SLICE_ROWS = 5_000


def weigh_sources(sources: DataFrame, curriculum: tuple = CURRICULUM) -> DataFrame:
    """Add ``source_rank``, ``first_weight`` and ``last_weight`` to a table with one
    row per source: the curriculum's entries in turn, by code point, null last."""
    entries = F.array(*[F.struct(F.lit(float(a)).alias("first_weight"), F.lit(float(b)).alias("last_weight"))
                        for a, b in curriculum])
    ranked = sources.withColumn("source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    entry = F.element_at(entries, ((F.col("source_rank") - 1) % len(curriculum) + 1).cast("int"))
    return ranked.withColumn("_entry", entry).select(*ranked.columns, "_entry.*")


def set_targets(sources: DataFrame, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words each source gives to the mix.

    Sources share ``budget`` times all words by weight.  None gives more than
    ``max_repeats`` times its own words; what is over is shared again by weight
    among the others.  With one word level for all, ``target = min(weight * level,
    cap)``; sources reach their caps in order of cap / weight, so the level
    follows from running sums in that order.
    """
    weight = (F.col("first_weight") + F.col("last_weight")) / 2
    full = F.col("source_size").cast("double") * max_repeats
    rows = sources.withColumn("_weight", weight).withColumn("_cap", F.when(weight > 0, full).otherwise(0.0))
    order = [F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight")).otherwise(0.0), F.col("source").asc_nulls_last()]
    all_rows = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    # The first source in this order that stays under its cap sets the level.
    level = F.when(F.col("_weight") > 0, left / F.sum("_weight").over(after))
    rows = rows.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_cap"), level))
    rows = rows.withColumn("_level", F.first("_level", ignorenulls=True).over(all_rows))
    target = F.when(F.col("_level").isNull(), F.col("_cap")).otherwise(F.least(F.col("_weight") * F.col("_level"), F.col("_cap")))
    return rows.withColumn("target", target).drop("_weight", "_cap", "_level")


def invert_demand(share: Column, first: Column, last: Column) -> Column:
    """Time in [0, 1] at which a source whose weight runs from ``first`` to
    ``last`` has given ``share`` of its words.

    The demand up to t is first * t + (last - first) * t^2 / 2; this is the root
    of that quadratic in a form that also holds for a constant weight.
    """
    wanted = share * (first + last) / 2
    return F.when(wanted <= 0, 0.0).otherwise(
        2 * wanted / (first + F.sqrt(F.greatest(first * first + 2 * (last - first) * wanted, F.lit(0.0)))))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        curriculum: tuple = CURRICULUM, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per input row: id, ``size`` (words), ``source_size``, ``target`` (words
    its source gives), ``taken`` (words the mix takes from the row, repeats counted),
    ``positions`` (the times of its uses, from 0 to 1) and its content keys.

    A row is used whole, once in each pass over its source whose demand reaches the
    middle of the row, so a source misses its target by half a document at most.
    Null text has size 0, a null source is a source of its own, and rows without
    words are not used.  Repeated rows are used like others.
    """
    sized = docs.select(F.col(doc_id), F.col(source).alias("source"), *content_key(doc_id, source, text),
                        count_words(F.col(text)).alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources = (set_targets(weigh_sources(sources, curriculum), budget, max_repeats)
               .withColumnRenamed("source", "_source").checkpoint())

    # A random place in the order of the source; a slice is a range of places.
    place = F.shiftrightunsigned(F.xxhash64(*KEY), 11) / F.lit(float(2**53))
    drawn = (sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_place", place)
             .withColumn("_slice", F.floor(F.col("_place") * F.ceil(F.col("_rows") / SLICE_ROWS)))
             .drop("source", "_source", "_rows"))
    slices = drawn.groupBy("source_rank", "_slice").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source_rank").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source_rank", "_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_carry"))
    inside = (Window.partitionBy("source_rank", "_slice").orderBy("_place", *KEY, F.col(doc_id))
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("_carry") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    reached = F.floor((F.col("target") - F.col("_before") - F.col("size") / 2) / F.col("source_size")) + 1
    uses = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), reached))).otherwise(0)
    passes = F.filter(F.array(*[F.lit(n) for n in range(max_repeats)]), lambda n: n < F.col("_uses"))
    times = F.transform(passes, lambda n: invert_demand(
        F.least((n * F.col("source_size") + F.col("_before")) / F.col("target"), F.lit(1.0)),
        F.col("first_weight"), F.col("last_weight")))
    return (drawn.join(slices, ["source_rank", "_slice"]).withColumn("_before", before).withColumn("_uses", uses)
            .select(doc_id, "size", "source_size", "target", (F.col("_uses") * F.col("size")).cast("long").alias("taken"),
                    times.alias("positions"), *KEY))


def order_for_training(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as the mix uses them, sorted by the added ``position``: a row that is
    used twice occurs twice, one that isn't used is left out.  Repeated rows share
    their positions.  An existing column ``position`` is replaced."""
    used = (mix(docs, doc_id, text, source).groupBy(*[F.col(k).alias(f"_of{k}") for k in KEY])
            .agg(F.first("positions").alias("_positions")).where(F.size("_positions") > 0))
    key1, key2 = content_key(doc_id, source, text)
    return (docs.join(used, (key1 == F.col("_of_key1")) & (key2 == F.col("_of_key2"))).drop("_of_key1", "_of_key2", "position")
            .withColumn("position", F.explode("_positions")).drop("_positions").orderBy("position"))


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes from every document, in training order; documents that it
    leaves out come last."""
    mixed = mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop(*KEY)
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
