import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest

from eventide.llm.alignment import BYTE_FILE, PIECE_FILE, align_tokenizers, byte_values
from tests.llm.corpus import SCHEMA, made_up_rows


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)


ODD = ["naïve 漢字 😀😀 مرحبا", "a  b\t\tc d", "<|endoftext|> <s></s> <0x41>", "▁ is changed by one side", "ﬁ ² ½", "=" * 5000 + " " * 3000,
       "​́x", "\r\n\r\n  x", "1234567890" * 30, " leading", "trailing  ", "it's we'll"]


def brute_force(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side, value = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_values()
    a_side.encode_special_tokens = True
    rows, corpus = [], Counter()
    for text in texts:
        links, groups = [], []
        if text:
            a = a_side.encode(" " + text, add_special_tokens=False)
            a = [(n, bytes(value[c] for c in t)) for n, t in zip(a.ids, a.tokens, strict=True)]
            b = [(n, bytes([n - 3]) if b_side.is_byte(n) else b_side.id_to_piece(n).replace("▁", " ").encode()) for n in b_side.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = [list(accumulate(len(t) for _, t in side)) for side in (a, b)]
                start = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([[n for (n, _), e in zip(side, at, strict=True) if start < e <= end] for side, at in zip((a, b), ends, strict=True)])
                    start = end
                links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        corpus.update(set(links))
        rows.append((groups, links))
    highest = Counter()
    for (x, _), n in corpus.items():
        highest[x] = max(highest[x], n)
    written = [";".join("|".join(",".join(map(str, side)) for side in g) for g in groups) for groups, _ in rows]
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(corpus[k] == highest[k[0]] for k in links), sum(corpus[k] for k in links), sha256(w.encode()).hexdigest() if w else "")
            for (groups, links), w in zip(rows, written, strict=True)]


def test_equals_brute_force(spark, files, monkeypatch):
    rows = [*made_up_rows(), *((500 + i, t, None, None, None, None, None) for i, t in enumerate(ODD))]
    expected = sorted((str(r[0]), *e) for r, e in zip(rows, brute_force([r[1] for r in rows], files), strict=True))
    docs = spark.createDataFrame(rows, SCHEMA)
    for pieces, parts in ((1, 1), (5, 7)):
        got = align_tokenizers(docs.repartition(pieces), *files, parts=parts)
        got = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
        assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == expected


def test_runs_of_many_blocks(files):
    """A task that writes several blocks gives the same counts as one with a single block."""
    import pyarrow as pa

    from eventide.llm import alignment

    aligner = alignment.Aligner(alignment.ByteTokenizer(open(files[0], "rb").read()), alignment.PieceTokenizer(open(files[1], "rb").read()), 3)
    texts = [r[1] for r in made_up_rows()] + ODD
    found, keys, times = aligner.align(texts)
    pairs, owners = keys >> 24, keys & ((1 << 24) - 1)
    assert len(set(zip(pairs.tolist(), owners.tolist(), strict=True))) == len(keys) and times.sum() == found["n_links"].sum()
    runs = []
    for low, high in ((0, 30), (30, len(texts))):
        inside = pairs[(owners >= low) & (owners < high)]
        distinct, n = alignment.np.unique(inside, return_counts=True)
        runs.append({"block": low, "part": 0, "pairs": alignment.pack(alignment.np.diff(distinct, prepend=0)), "docs": alignment.pack(n)})
    merged = alignment._merge(len(aligner.b.bytes))(pa.Table.from_pylist(runs))
    corpus = Counter(pairs.tolist())
    for run, totals in zip(runs, merged["totals"].to_pylist(), strict=True):
        mine = alignment.np.cumsum(alignment.unpack(run["pairs"])).tolist()
        assert (alignment.unpack(totals) >> 1).tolist() == [corpus[p] for p in mine]


def test_long_white_space_and_empty_tables(spark, files):
    texts = ["x" + " " * 1_200_000 + "y", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in align_tokenizers(docs, *files).collect()}
    assert got[0].n_a > 0 and got[0].groups_sha256 and got[1].n_a == got[2].n_links == 0 and got[1].groups_sha256 == ""
    assert align_tokenizers(docs.where("doc_id = 1"), *files).count() == 1
    assert align_tokenizers(docs.limit(0), *files).count() == 0
