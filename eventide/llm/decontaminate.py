"""Benchmark decontamination by Wu-Manber search over words.

The test strings are runs of ``WINDOW`` consecutive benchmark words.  A search
moves a window over the document's words and looks up the last two of them (a
block) in a shift table: how far can the window move before that block could
line up with a test string?  Most blocks occur in no test string, so most
positions are skipped.  Where the shift is zero, the block's bucket holds the
test strings that end in it, and comparing word for word confirms an occurrence.

Documents are searched in place, without a shuffle.  The benchmark travels to
the tasks in parts of bounded size, one pass over the rows per part.  Results are
written between passes, so a task never holds the tables of two parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import split_words
from eventide.runtime import ship_package

WINDOW = 10
BLOCK = 2
# Most benchmark characters in one part of the search tables, which take about a
# hundred times as many bytes.
PART_CHARS = 4_000_000

class Patterns:
    """Shift table and suffix buckets for test strings of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list[int]]] = defaultdict(lambda: defaultdict(list))

    def add(self, words: tuple, item: int) -> None:
        for end in range(self.block, self.length + 1):
            block, move = words[end - self.block:end], self.length - end
            self.shift[block] = min(move, self.shift.get(block, move))
        owners = self.buckets[words[-self.block:]][words]
        if not owners or owners[-1] != item:
            owners.append(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Start and owners of every occurrence in ``words``."""
        size, block, shift, skip = self.length, self.block, self.shift.get, self.length - self.block + 1
        end, last = size, len(words)
        while end <= last:
            suffix = tuple(words[end - block:end])
            move = shift(suffix, skip)
            if move:
                end += move
                continue
            owners = self.buckets[suffix].get(tuple(words[end - size:end]))
            if owners:
                yield end - size, owners
            end += 1


def build_patterns(items: list[tuple[int, bytes]], window: int = WINDOW) -> list[Patterns]:
    """One table for the full windows, and one for each length of shorter item."""
    tables: dict[int, Patterns] = {}
    for item, text in items:
        words = split_words(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            tables.setdefault(size, Patterns(size)).add(tuple(words[at:at + size]), item)
    for table in tables.values():       # plain dictionaries from here on: a search adds nothing
        table.buckets = {k: dict(v) for k, v in table.buckets.items()}
    return list(tables.values())


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])
_FOUND_TYPE = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def _search(items: list[tuple[str, bytes]], window: int):
    """A column function that adds what one part of the benchmark finds to what
    earlier parts found."""
    tables: list[Patterns] = []

    @F.arrow_udf(_FOUND_TYPE)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        if not tables:
            tables.extend(build_patterns([(n, text) for n, (_, text) in enumerate(items)], window))
        out = []
        for text, known in zip(texts, earlier, strict=True):
            words, known = split_words(text.as_py()), known.as_py()
            spans, found = [(s["start"], s["end"]) for s in known["spans"]], set(known["items"])
            for table in tables:
                for at, owners in table.find(words):
                    spans.append((at, at + table.length))
                    found.update(items[n][0] for n in owners)
            out.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in join_spans(spans)],
                        "items": sorted(found)})
        return pa.array(out, _FOUND)

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with a struct column ``benchmark_hits``: the number of words, the
    spans of words inside benchmark passages, and the benchmark items found.

    A passage is ``window`` consecutive benchmark words, or a whole item that is
    shorter.  Null text has no words.  Benchmark rows with the same id count as
    one item; a null id reads as an empty string.  An existing column of the same
    name is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.col(item_text).cast("binary").alias("text")).where("text is not null").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + chars // part_chars
    found = F.from_json(F.lit('{"n_words":0,"spans":[],"items":[]}'), _FOUND_TYPE)
    for part in range(parts):
        if part:
            docs = docs.withColumn("benchmark_hits", found).checkpoint()
            found = F.col("benchmark_hits")
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        found = _search([(r.id, bytes(r.text)) for r in rows], window)(F.col(text).cast("binary"), found)
    return docs.withColumn("benchmark_hits", found)


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its words, the words inside benchmark passages, the
    number of items found, the SHA-256 of their sorted ids, and the verdict."""
    found = benchmark_hits(docs.select(doc_id, text), benchmark, text)
    hits = F.aggregate("benchmark_hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (found.select(doc_id, "benchmark_hits.n_words", hits.alias("n_hit"), F.col("benchmark_hits.items").alias("items"))
            .select(doc_id, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    ship_package(spark)
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
