"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint keeps one bit per position: whether more than half of the text's
shingle hashes have it set.  Texts that share most shingles get fingerprints
that differ in few bits.

To find all fingerprints within ``max_bits`` of each other, each 64-bit
fingerprint is read as ``PIECES`` pieces.  If two fingerprints differ in at most
3 bits, one of their two halves differs in at most 1, so a search of each half
with that smaller radius misses nothing, and the smaller radius keeps the shards
of the trees nearly disjoint.

A vantage-point tree splits the pieces by their distance to a chosen point: the
near side and the far side.  By the triangle inequality only pieces within the
radius of the border can have partners across it; those go to both sides.  The
upper tree is fitted on a bounded sample and deals every fingerprint to shards.
Each shard is split further in the same way until a part is small, and full
fingerprints are compared there.

Equal fingerprints are merged first, so copies cost nothing, and a part reports
each fingerprint's group instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.components import connected_components
from eventide.llm.text import KEY, content_key
from eventide.runtime import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PIECES = 2
# The upper tree: fingerprints it is fitted on, and the sample's share per shard.
SAMPLE = 50_000
SHARD_SAMPLE = 100
# Fingerprints that are compared with each other directly.
SMALL = 500


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z) word shingles, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        hashes = np.array([xxh64_intdigest(joined, SEED)], dtype=np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
        pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends[size - 1:].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(starts))
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):       # a bounded part of a long text at a time
        rows = hashes[at:at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def simhash(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit number; null text gives 0."""
    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), size) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return compute(text.cast("binary"))


def _distance(a: np.ndarray, b: np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _piece(prints: np.ndarray, piece: int) -> np.ndarray:
    """One of the ``PIECES`` bit ranges of each fingerprint."""
    width = 64 // PIECES
    return (prints >> np.uint64(piece * width)) & np.uint64((1 << width) - 1)


def _split(values: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and border that divide ``values`` best: the larger side,
    border copies included, is smallest.  None if no border divides them."""
    best, choice = len(values), None
    for point in values[np.linspace(0, len(values) - 1, 8).astype(int)]:
        upto = np.cumsum(np.bincount(_distance(values, point), minlength=65 + radius))
        near = upto[np.minimum(np.arange(65) + radius, len(upto) - 1)]
        larger = np.maximum(near, len(values) - upto[:65])
        border = int(np.argmin(larger))
        if larger[border] < best:
            best, choice = int(larger[border]), (point, border)
    return choice if best < 0.9 * len(values) else None


def fit_tree(values: np.ndarray, radius: int, leaf: int) -> list[tuple]:
    """Upper tree as a list of nodes: (point, border, near child, far child), or
    an empty tuple for a shard."""
    nodes: list[tuple] = []

    def grow(part: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(())
        split = _split(part, radius) if len(part) > leaf else None
        if split:
            point, border = split
            d = _distance(part, point)
            nodes[at] = (point, border, grow(part[d <= border]), grow(part[d > border]))
        return at

    grow(values)
    return nodes


def shards_of(values: np.ndarray, tree: list[tuple], radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the rows that belong there: on its side of every border,
    or within ``radius`` of it."""
    waiting = [(0, np.arange(len(values)))]
    while waiting:
        at, rows = waiting.pop()
        if not len(rows):
            continue
        if not tree[at]:
            yield at, rows
            continue
        point, border, near, far = tree[at]
        d = _distance(values[rows], point)
        waiting += [(near, rows[d <= border + radius]), (far, rows[d > border])]


def _groups(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups linked by direct comparison: each fingerprint reached is compared
    once with those not reached yet."""
    left = np.sort(prints)
    while len(left):
        root, left, reached = left[0], left[1:], [left[0]]
        found = []
        while reached and len(left):
            close = _distance(left, reached.pop()) <= max_bits
            if close.any():
                reached.extend(left[close])
                found.append(left[close])
                left = left[~close]
        if found:
            yield np.concatenate(found), root


def link_shard(prints: np.ndarray, piece: int, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, group's fingerprint) that connect all fingerprints of
    a shard within ``max_bits`` of each other, if their pieces are within
    ``radius``."""
    ends, roots, waiting = [], [], [prints]
    while waiting:
        part = waiting.pop()
        values = _piece(part, piece)
        split = _split(values, radius) if len(part) > SMALL else None
        if split:
            d = _distance(values, split[0])
            waiting += [part[d <= split[1] + radius], part[d > split[1]]]
            continue
        for members, root in _groups(part, max_bits):
            ends.append(members)
            roots.append(np.full(len(members), root, dtype=np.uint64))
    if not ends:
        return np.array([], np.uint64), np.array([], np.uint64)
    return np.concatenate(ends), np.concatenate(roots)


def sample_fingerprints(prints: DataFrame) -> np.ndarray:
    """One in ``every`` of the distinct ``fingerprint`` values by hash: at most about half
    of them, and about SAMPLE however large the corpus."""
    every = 2 + prints.count() // SAMPLE
    return np.sort(np.array([r[0] for r in prints.select("fingerprint").where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).collect()], dtype=np.int64)).view(np.uint64)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values
    within ``max_bits`` of each other."""
    radius = max_bits // PIECES
    sample = sample_fingerprints(prints)
    trees = [fit_tree(_piece(sample, p), radius, SHARD_SAMPLE) for p in range(PIECES)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False)
            for p, tree in enumerate(trees):
                for shard, rows in shards_of(_piece(column.view(np.uint64), p), tree, radius):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), p, np.int32)), pa.array(np.full(len(rows), shard, np.int32)),
                         pa.array(column[rows])], ["piece", "shard", "fingerprint"])

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ends, roots = link_shard(rows["fingerprint"].to_numpy().view(np.uint64), int(key[0]), radius, max_bits)
        return pd.DataFrame({"a": ends.view(np.int64), "b": roots.view(np.int64)})

    return (prints.select("fingerprint").mapInArrow(deal, "piece int, shard int, fingerprint bigint")
            .groupBy("piece", "shard").applyInPandas(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits), ``component_id``.

    The component is named after the smallest id reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Texts without words have fingerprint
    zero and link like any other.  A null id never names a component unless all
    its ids are null.  Further columns are the content keys of the rows and whether
    a row is the first of its group.
    """
    prints = docs.select(doc_id, *content_key(doc_id, text), simhash(F.col(text), size).alias("fingerprint")).checkpoint()
    place = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), *KEY)
    distinct = prints.groupBy("fingerprint").agg(F.min(place).alias("_first")).checkpoint()
    groups = connected_components(link_fingerprints(distinct, max_bits))
    rooted = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root")))
    names = rooted.groupBy("_root").agg(F.min("_first").alias("_first"))
    named = rooted.select("fingerprint", "_root").join(names, "_root").select("fingerprint", "_first")
    first = F.col("_first")
    return (prints.join(named, "fingerprint")
            .select(doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), first["id"].alias("component_id"), *KEY,
                    ((F.col("_key1") == first["_key1"]) & (F.col("_key2") == first["_key2"])).alias("is_first")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the row of the smallest id (null last) of each group of near
    duplicates; of repeated rows one stays."""
    firsts = near_duplicates(docs, doc_id, text, size, max_bits).where("is_first").select(*[F.col(k).alias(f"_of{k}") for k in KEY])
    key1, key2 = content_key(doc_id, text)
    return (docs.join(firsts, (key1 == F.col("_of_key1")) & (key2 == F.col("_of_key2")))
            .dropDuplicates(["_of_key1", "_of_key2"]).drop("_of_key1", "_of_key2"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    ship_package(spark)
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop(*KEY, "is_first")
