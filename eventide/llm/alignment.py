"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, both
have finished a group, and every token of one side is linked with every token of the
other side in the group.  How often two token ids are linked, counted in documents,
tells which ids stand for each other: a token's best partner is the one with the
highest count.

The counts are too many for memory, so they are made by an external sort:

1. Documents are tokenized in place, in blocks.  A block's links are sorted by token of
   the first side, then of the second, and counted.  They are dealt by the first token
   to parts (a radix partition); each part of a block is one compressed run.
2. The tasks of a part merge its runs over a heap.  Runs come in order of the first
   token, so all its pairs are there at once: their counts are added up, the highest is
   known, and both go back to the runs they came from.
3. Each block adds up what came back, document by document.

Only a block's distinct pairs travel, so a pair that every document has costs one entry
for each block.  A token of the first side is merged in one task, from one entry for
each of its pairs and blocks.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from eventide.llm.text import BLOCK_BYTES, byte_lengths, cuts
from eventide.runtime import run_folder, ship_package

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How the byte-level tokenizer cuts a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder fails on longer runs of white space.
MOST_SPACE = 100_000
# Most text bytes and links held for one block.
BLOCK_TEXT, BLOCK_LINKS = 8 * BLOCK_BYTES, 8_000_000
# Parts that the runs are dealt to: so many, and one more for so many documents.
PARTS, PART_DOCS = 64, 200_000
_DOC_BITS = np.int64(24)

_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteTokenizer:
    """Byte-level BPE from the contents of a ``tokenizers`` file.  Ids number the merges
    in order, so they serve as ranks for the faster encoder."""

    def __init__(self, file: bytes):
        value, vocabulary = byte_values(), json.loads(file)["model"]["vocab"]
        ranks = {bytes(value[c] for c in token): n for token, n in vocabulary.items()}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_str(file.decode())
        self.slow.encode_special_tokens = True
        self.long_space = re.compile(rf"\s{{{MOST_SPACE}}}")
        self.bytes = [b""] * (1 + max(ranks.values()))
        for token, n in ranks.items():
            self.bytes[n] = token

    def encode(self, text: str) -> list[int]:
        if len(text) > MOST_SPACE and self.long_space.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A ``sentencepiece`` model from the contents of its file.  It puts a space before
    the text by itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = ((n, self.model.id_to_piece(n)) for n in range(self.model.get_piece_size()))
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(n) else p.replace("▁", " ").encode() for n, p in pieces]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def collapse(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


class Aligner:
    """Finds groups and links of texts.  A pair of ids is one number that sorts by part,
    then by first and second id."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer, parts: int):
        self.a, self.b, self.parts = a, b, min(parts, len(a.bytes))
        self.sizes = [np.array([len(t) for t in side.bytes], dtype=np.int64) for side in (a, b)]
        # The tokens as written in a list of groups, each followed by the sign after it.
        self.written = [f"{n}{sign}".encode() for side, end in ((a, "|"), (b, ";")) for n in range(len(side.bytes)) for sign in (",", end)]
        self.row = -(-len(a.bytes) // self.parts)       # ids of one part
        self.part_width = self.row * len(b.bytes)

    def tokenize(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides; none where a side doesn't give back the text."""
        if text:
            whole = b" " + text.encode()
            a = self.a.encode(" " + text)
            if b"".join(map(self.a.bytes.__getitem__, a)) == whole:
                b = self.b.encode(text)
                if b"".join(map(self.b.bytes.__getitem__, b)) == whole:
                    return a, b
        return [], []

    def align(self, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Counts of each text; keys of its links (pair, then number of the text) and how
        often each occurs."""
        tokens = [self.tokenize(t) for t in texts]
        sides = [np.fromiter((n for t in tokens for n in t[s]), dtype=np.int64) for s in (0, 1)]
        counts = [np.array([len(t[s]) for t in tokens], dtype=np.int64) for s in (0, 1)]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, sides, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        edges = [np.searchsorted(g, np.arange(len(shared) + 1)) for g in group]     # group g has edges[g]:edges[g + 1]
        last = np.concatenate([[0], np.cumsum(counts[0])])
        first_group = np.append(group[0], len(shared))[last]                        # text t has first_group[t]:first_group[t + 1]
        owner = np.repeat(np.arange(len(texts)), np.diff(first_group))
        links = np.bincount(owner, np.diff(edges[0]) * np.diff(edges[1]), len(texts)).astype(np.int64)
        found = {"n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(first_group), "n_links": links,
                 "groups_sha256": self._digests(sides, group, edges, counts[0] + counts[1])}
        return found, *self._links(sides, group, owner, len(shared))

    def _digests(self, sides: list, group: list, edges: list, sizes: np.ndarray) -> list[str]:
        """SHA-256 of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(sides[0]) + len(sides[1]), dtype=np.int64)
        for s, (ids, g) in enumerate(zip(sides, group, strict=True)):
            closes = np.diff(g, append=-1) != 0
            codes[np.arange(len(ids)) + edges[1 - s][g + s]] = 2 * (ids + s * len(self.a.bytes)) + closes
        ends = np.cumsum(sizes)
        return [sha256(b"".join(map(self.written.__getitem__, codes[e - n:e].tolist()))[:-1]).hexdigest() if n else ""
                for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]

    def _links(self, sides: list, group: list, owner: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
        # Ids that repeat in a group are taken once and multiplied, so that a long run of
        # one character doesn't give its square in links.
        (ga, a, times_a), (gb, b, times_b) = (
            (key // len(side.bytes), key % len(side.bytes), times)
            for side, (key, times) in ((side, collapse(g * len(side.bytes) + ids, np.ones(len(ids), np.int64)))
                                       for side, ids, g in zip((self.a, self.b), sides, group, strict=True)))
        starts = np.searchsorted(gb, np.arange(groups + 1))
        partners = np.diff(starts)[ga]
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for low, high in cuts(partners, BLOCK_LINKS):
            n = partners[low:high]
            at = np.repeat(np.arange(low, high), n)
            to = np.arange(len(at)) + np.repeat(starts[ga[low:high]] - np.cumsum(n) + n, n)
            token = a[at]
            pair = ((token % self.parts) * self.row + token // self.parts) * len(self.b.bytes) + b[to]
            out.append(collapse(pair << _DOC_BITS | owner[ga[at]], times_a[at] * times_b[to]))
        return collapse(*(np.concatenate(c) for c in zip(*out, strict=True)))


def _blocks(files: tuple[bytes, bytes], parts: int, schema: pa.Schema):
    """Tokenize documents and give each block's documents and runs."""

    def runs(aligner: Aligner, block: int, held: list) -> pa.RecordBatch:
        keys, times = collapse(*(np.concatenate(c) for c in zip(*held, strict=True)))
        pairs = keys >> _DOC_BITS
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        docs = np.diff(first, append=len(pairs))
        cut = np.searchsorted(pairs[first], np.arange(aligner.parts + 1) * aligner.part_width)
        rows = []
        for part in np.flatnonzero(np.diff(cut)):
            low, high = cut[part], cut[part + 1]
            of = slice(first[low], first[high - 1] + docs[high - 1])
            rows.append({"block": block, "part": part, "pairs": pack(np.diff(pairs[first[low:high]], prepend=0)), "docs": pack(docs[low:high]),
                         "links": pack(np.stack([keys[of] & ((1 << 24) - 1), times[of]]).astype(np.int64))})
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(files[0]), PieceTokenizer(files[1]), parts)
        block, at, size, held = TaskContext.get().partitionId() << 32, 0, 0, []
        for batch in batches:
            sizes = byte_lengths(batch.column(1))
            for low, high in cuts(sizes):
                if held and (size + sizes[low:high].sum() > BLOCK_TEXT or sum(len(k) for k, _ in held) > BLOCK_LINKS
                             or at + high - low >= 1 << 24):
                    yield runs(aligner, block, held)
                    block, at, size, held = block + 1, 0, 0, []
                piece = batch.slice(low, high - low)
                found, keys, times = aligner.align(piece.column(1).to_pylist())
                held.append((keys + at, times))
                columns = {"doc_id": piece.column(0), "block": np.full(high - low, block), "at": np.arange(at, at + high - low)} | found
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(high - low, f.type)
                                                  for f in schema], schema=schema)
                at, size = at + high - low, size + int(sizes[low:high].sum())
        if held:
            yield runs(aligner, block, held)

    return run


def _merge(second_ids: int):
    """Add up the counts of one part's runs.  Each run gets back, for each of its pairs,
    twice the count in all documents, and one more where it's the first id's highest."""

    def entries(run: int, pairs: bytes, docs: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        keys, counts = np.cumsum(unpack(pairs)), unpack(docs)
        tokens = keys // second_ids
        first = np.flatnonzero(np.diff(tokens, prepend=-1))
        for low, high in zip(first, [*first[1:], len(keys)], strict=True):
            yield int(tokens[low]), run, keys[low:high], counts[low:high]

    def merge(table: pa.Table) -> pa.Table:
        back: list[list] = [[] for _ in range(table.num_rows)]
        merged = heapq.merge(*(entries(n, p.as_py(), d.as_py()) for n, (p, d) in enumerate(zip(table["pairs"], table["docs"], strict=True))),
                             key=lambda e: e[:2])
        for _, same in groupby(merged, key=lambda e: e[0]):
            _, owners, keys, counts = zip(*same, strict=True)
            _, place = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
            answers = (2 * total + (total == total.max()))[place]
            for owner, part in zip(owners, np.split(answers, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
                back[owner].append(part)
        return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array([pack(np.concatenate(b)) for b in back], pa.binary())})

    return merge


def _sum_up(names: list[str]):
    """Add what came back for a block's runs to its documents."""

    def sum_up(block: pa.Table, totals: pa.Table) -> pa.Table:
        is_doc = pa.compute.is_null(block["part"])
        docs, runs = block.filter(is_doc), block.filter(pa.compute.invert(is_doc))
        answers = dict(zip(totals["part"].to_pylist(), totals["totals"], strict=True))
        best, sums = np.zeros((2, docs.num_rows), dtype=np.int64)
        for part, n, links in zip(runs["part"].to_pylist(), runs["docs"], runs["links"], strict=True):
            at, times = unpack(links.as_py()).reshape(2, -1)
            answer = np.repeat(unpack(answers[part].as_py()), unpack(n.as_py()))
            np.add.at(best, at, times * (answer & 1))
            np.add.at(sums, at, times * (answer >> 1))
        at = docs["at"].to_numpy()
        docs = docs.append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(sums[at]))
        return docs.select(names)

    return sum_up


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text",
                     parts: int | None = None) -> DataFrame:
    """One row per document: its id as ``doc_id``, the tokens of both tokenizers ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of their first token), ``count_sum``
    (of the counts over all links) and ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2,b3``).

    A pair's count is the number of documents that link it.  Null and empty texts have no
    tokens, and neither have texts that a tokenizer changes; their digest is empty.
    Repeated rows are documents of their own.  Other columns are left out, whatever their
    names.  The files are read on the driver and sent to the tasks (a few MB)."""
    spark, files = docs.sparkSession, []
    for name in (byte_file, piece_file):
        with open(name, "rb") as file:
            files.append(file.read())
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = parts or PARTS + docs.count() // PART_DOCS
    stored = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(
        f"block long, at long, {_COUNTS}, part int, pairs binary, docs binary, links binary")])
    from pyspark.sql.pandas.types import to_arrow_schema

    folder = run_folder(spark, "alignment")
    docs.mapInArrow(_blocks(tuple(files), parts, to_arrow_schema(stored)), stored).write.parquet(folder)
    blocks = spark.read.schema(stored).parquet(folder)
    second_ids = len(PieceTokenizer(files[1]).bytes)
    totals = (blocks.where("part is not null").select("block", "part", "pairs", "docs").groupBy("part")
              .applyInArrow(_merge(second_ids), "block long, part int, totals binary"))
    result = StructType([stored["doc_id"], *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")])
    return (blocks.drop("pairs").groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(_sum_up(result.names), result))


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under both tokenizers, how they line up, and how common
    the links between them are.  ``tokenizers`` is the folder with the vocabulary files,
    by default that in ``TOKENIZER_DIR``."""
    ship_package(spark)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/{BYTE_FILE}", f"{folder}/{PIECE_FILE}")
