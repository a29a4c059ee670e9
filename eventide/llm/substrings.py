"""Exact substring deduplication over super-k-mers.

A window is ``WINDOW`` consecutive words.  A window that also starts earlier in the
corpus is a copy, and every word that a copy covers is removed.

Equal windows must meet to be compared, but sending each window on its own would
send every word many times.  Each window has a minimiser: the run of
``MINIMISER`` words inside it with the smallest hash.  Neighbouring windows mostly
share it, and equal windows always do.  So consecutive windows with one minimiser
travel together as one packed string (a super-k-mer) to the minimiser's bucket.
There, strings are sorted by minimiser and corpus order, and the hashes of their windows are
sorted in turn: of equal ones all but the first are copies.  A window is known by two
independent 64-bit hashes.

Strings that repeat inside a batch of documents are settled before the shuffle, so
a text with very many copies sends a few strings per batch.  The strings that a batch
has for one bucket travel compressed.

A phrase in very many surroundings would send all of them to one task.  So the minimisers
of a part of the documents are counted first, and runs of words that are too frequent
become minimisers only of windows that have no other.  Their windows are spread by the
words around them.  A task holds one batch of strings and 16 bytes for each distinct
window of the minimiser it is at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.text import byte_lengths, byte_runs, content_key, cuts, find_words, run_hashes
from eventide.runtime import ship_package

WINDOW = 20
MINIMISER = 3
# Bytes of packed strings remembered while a batch is cut.
HELD_BYTES = 10_000_000
# Bytes of text whose words are hashed at once.  Hashing takes about 40 times as much, and a
# Python worker rarely gives memory back.
HASHED_BYTES = 200_000
# Most windows that a run of words may be the minimiser of, as estimated from a part of
# about SAMPLE documents, and the fewest that must be seen there.
MANY_WINDOWS, SEEN_WINDOWS, SAMPLE = 1_000_000, 20, 20_000

_HOT = np.uint64(1 << 63)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def minimisers(runs: np.ndarray, width: int, frequent: np.ndarray) -> np.ndarray:
    """Smallest of each ``width`` runs of words; those in ``frequent`` (sorted) come after all
    others."""
    runs = runs >> np.uint64(1)
    if len(frequent):
        found = frequent[np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)] == runs
        runs = np.where(found, runs | _HOT, runs)
    return _sliding_min(runs, width)


def super_kmers(texts: list[bytes], window: int, frequent: np.ndarray) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Text number, first window, number of windows, minimiser and packed words of every
    super-k-mer.  Words must be separated by single spaces."""
    w = find_words(texts)
    n = len(w.starts)
    if n < window:
        return
    size = min(MINIMISER, window)
    at = np.arange(n - size + 1)
    least = minimisers(run_hashes(byte_runs(w.data, w.starts, w.ends), at, at + size), window - size + 1, frequent)
    owner = w.owner[:len(least)]
    inside = np.arange(len(least)) + window <= w.first[1:][owner]
    cut = np.ones(len(least) + 1, dtype=bool)
    cut[1:-1] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(cut)
    begin, end = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
    data = w.data.tobytes()
    for text, first, count, key, low, high in zip(
            owner[begin].tolist(), (begin - w.first[owner[begin]]).tolist(), (end - begin).tolist(),
            least[begin].view(np.int64).tolist(), w.starts[begin].tolist(), w.ends[end + window - 2].tolist(), strict=True):
        yield text, first, count, key, data[low:high]


def frequent_minimisers(texts: DataFrame, window: int, many: int) -> np.ndarray:
    """Runs of words that are the minimiser of more than about ``many`` windows of all ``text`` in
    rows with a content key."""
    every = 1 + texts.count() // SAMPLE
    part = texts.where(F.pmod("_key1", F.lit(every)) == 0).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in cuts(byte_lengths(batch.column(0)), HASHED_BYTES):
                found = [(key, n) for _, _, n, key, _ in super_kmers(
                    [b" ".join((t or b"").split()) for t in batch.column(0)[start:end].to_pylist()], window, np.zeros(0, np.uint64))]
                yield pa.RecordBatch.from_pydict({"run": pa.array([k for k, _ in found], pa.int64()), "n": pa.array([n for _, n in found], pa.int64())})

    counts = part.mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > max(many // every, SEEN_WINDOWS if every > 1 else 0)).select("run").collect()
    return np.sort(np.array([r.run for r in found], dtype=np.int64).view(np.uint64))


_STRINGS = pa.schema([("minimiser", pa.int32()), ("id", pa.int64()), ("_key1", pa.int64()), ("first", pa.int32()),
                      ("windows", pa.int32()), ("words", pa.binary())])
_STRING_TYPES = "minimiser int, id bigint, _key1 bigint, first int, windows int, words binary"
_PACKED = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))


def _cut(batches: Iterator[pa.RecordBatch], window: int, buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Super-k-mers of documents (id, key, text), packed by bucket.  Those that an
    earlier document of the batch has too are all copies and travel without their
    words."""
    for batch in batches:
        order = pc.sort_indices(batch, [("id", "ascending"), ("_key1", "ascending")])
        seen, held, out = {}, 0, [[] for _ in _STRINGS]
        for start, end in cuts(byte_lengths(batch.column("text"))[order.to_numpy()], HASHED_BYTES):
            ids, keys, texts = (c.to_pylist() for c in batch.take(order[start:end]).columns)
            for text, first, count, minimiser, words in super_kmers([b" ".join((t or b"").split()) for t in texts], window, frequent):
                place = (keys[text], first)
                known = seen.setdefault(words, place)
                minimiser &= 0x7FFFFFFF         # rarely, two share a number and are compared together
                if known is place:
                    held += len(words)
                elif known == place:
                    continue                                    # the same document again
                else:
                    minimiser, words = (keys[text] ^ first) & 0x7FFFFFFF, None      # any bucket will do
                for column, value in zip(out, (minimiser, ids[text], *place, count, words), strict=True):
                    column.append(value)
            if held > HELD_BYTES or end == len(order):
                yield _pack(out, buckets)
                seen, held, out = {}, 0, [[] for _ in _STRINGS]


def _pack(columns: list[list], buckets: int) -> pa.RecordBatch:
    """One compressed value for each bucket with rows."""
    table = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _STRINGS, strict=True)], schema=_STRINGS)
    bucket = table.column(0).to_numpy() % buckets
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    packed = []
    for rows in np.split(order, starts[1:]) if len(found) else []:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _STRINGS, options=_PACKED) as writer:
            writer.write_batch(table.take(pa.array(rows)))
        packed.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "strings"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for strings in batch.column("strings"):
            yield from pa.ipc.open_stream(strings.as_buffer())


def window_hashes(strings: pa.Array, counts: np.ndarray, window: int) -> np.ndarray:
    """Two hashes of each window of packed strings, one string after the other."""
    found = []
    for start, end in cuts(byte_lengths(strings), HASHED_BYTES):
        w, n = find_words(strings[start:end]), counts[start:end]
        at = np.repeat(w.first[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
        words = byte_runs(w.data, w.starts, w.ends)
        found.append(np.stack([run_hashes(words, at, at + window), byte_runs(w.data, w.starts[at], w.ends[at + window - 1])]))
    return np.concatenate(found, axis=1)


def repeats(hashes: np.ndarray) -> np.ndarray:
    """Whether each pair of hashes stands earlier too."""
    order = np.lexsort(hashes)
    found = np.zeros(len(order), dtype=bool)
    found[order[1:]] = (hashes[:, order[1:]] == hashes[:, order[:-1]]).all(axis=0)
    return found


def _find_copies(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occurred earlier.  Rows come by minimiser and then in
    corpus order."""
    minimiser, last, known = None, None, np.zeros((2, 0), np.uint64)
    for batch in batches:
        settled = batch.filter(pc.is_null(batch["words"]))
        yield settled.select(["id", "_key1", "first", "windows"])
        batch = batch.filter(pc.is_valid(batch["words"]))
        for start, end in cuts(byte_lengths(batch["words"])):
            rows = batch.slice(start, end - start)
            keys, places = rows["minimiser"].to_numpy(), list(zip(*(rows[c].to_pylist() for c in ("id", "_key1", "first")), strict=True))
            if keys[0] != minimiser:
                known = known[:, :0]
            # The same document again has the same places.
            new = np.array([place != before for place, before in zip(places, [last, *places], strict=False)])
            rows, keys_new = rows.filter(pa.array(new)), keys[new]
            minimiser, last = keys[-1], places[-1]
            if not len(keys_new):
                continue
            counts = rows["windows"].to_numpy().astype(np.int64)
            hashes = np.concatenate([known, window_hashes(rows["words"], counts, window)], axis=1)
            again = repeats(hashes)
            # Windows of the last minimiser may occur in the rows that follow.
            kept = np.concatenate([np.full(known.shape[1], keys[0] == minimiser), np.repeat(keys_new == minimiser, counts)])
            again, known = again[known.shape[1]:], hashes[:, kept & ~again]
            owner, at = np.repeat(np.arange(len(counts)), counts), np.arange(len(again)) - np.repeat(np.cumsum(counts) - counts, counts)
            opens = again & (~np.concatenate([[False], again[:-1]]) | (at == 0))
            begin = np.flatnonzero(opens)
            length = np.add.reduceat(again, begin, dtype=np.int64) if len(begin) else begin
            source = rows.take(pa.array(owner[begin]))
            yield pa.RecordBatch.from_arrays(
                [source["id"], source["_key1"], pa.array(source["first"].to_numpy() + at[begin], pa.int32()), pa.array(length, pa.int32())],
                ["id", "_key1", "first", "windows"])


def copied_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   many: int = MANY_WINDOWS) -> DataFrame:
    """Runs of copied windows: id and content key of the row, first window, number of
    windows.  Corpus order is by id (null last), then by start."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), content_key(doc_id, text)[0], F.col(text).cast("binary").alias("text"))
    # Packed strings of a bucket reach a task at once, so buckets are smaller than other partitions.
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = frequent_minimisers(rows, window, many)
    return (rows.mapInArrow(lambda b: _cut(b, window, buckets, frequent), "bucket int, strings binary")
            .repartitionById(buckets, "bucket")
            .mapInArrow(_unpack, _STRING_TYPES)
            .sortWithinPartitions("minimiser", F.col("id").asc_nulls_last(), "_key1", "first")
            .mapInArrow(lambda b: _find_copies(b, window), "id bigint, _key1 bigint, first int, windows int"))


def keep_words(text: bytes | None, runs: list[dict] | None, window: int = WINDOW) -> tuple[int, list[bytes]]:
    """Number of words of a text, and the words that no copied window covers."""
    words = (text or b"").split()
    if not runs:
        return len(words), words
    kept, at = [], 0
    for run in sorted(runs, key=lambda r: r["first"]):
        kept += words[at:run["first"]]
        at = max(at, run["first"] + run["windows"] + window - 1)
    return len(words), kept + words[at:]


def remove_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                  many: int = MANY_WINDOWS) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed`` and the ``text`` that is
    left, its words joined by single spaces.

    Null text has no words and is left empty.  Rows equal in id and text count as one
    document, and each gets its result.  Of rows with one id and different texts the
    order is arbitrary but repeatable.  Other columns are not returned.  Ids are whole
    numbers.  Runs of words that many windows (``many``) would share as their minimiser
    are avoided, which doesn't change the result.
    """
    runs = (copied_windows(docs, doc_id, text, window, many).groupBy(F.col("_key1").alias("_key"), F.col("id").alias("_id"))
            .agg(F.collect_list(F.struct("first", "windows")).alias("runs")))
    rows = docs.select(doc_id, F.col(text).cast("binary").alias("_text"), content_key(doc_id, text)[0])
    rows = rows.join(runs, (F.col("_key1") == F.col("_key")) & F.col(doc_id).cast("long").eqNullSafe(F.col("_id")), "left")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in cuts(byte_lengths(batch.column("_text"))):
                ids, texts, copied = batch.slice(start, end - start).columns
                n_words, n_removed, left = [], [], []
                for value, found in zip(texts, copied, strict=True):
                    n, kept = keep_words(value.as_py(), found.as_py(), window)
                    n_words.append(n)
                    n_removed.append(n - len(kept))
                    left.append(b" ".join(kept).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.string())],
                    [doc_id, "n_words", "n_removed", "text"])

    schema = StructType([docs.schema[doc_id]]).add("n_words", "long").add("n_removed", "long").add("text", "string")
    return rows.select(doc_id, "_text", "runs").mapInArrow(keep, schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document, and the digest of what is left."""
    ship_package(spark)
    kept = remove_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
