import hashlib
import re

from eventide.llm.decontaminate import benchmark_hits, contamination
from tests.llm.corpus import SCHEMA, made_up_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    words, hit, found = fold(text), set(), set()
    for item, other in items:
        test = fold(other)
        size = min(10, len(test))
        windows = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_equal_a_plain_search(spark):
    rows = made_up_rows()
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    items = [(i, " ".join((texts[j] or "").split()[2:2 + k]).upper() if i % 2 else texts[j])
             for i, (j, k) in enumerate([(0, 12), (5, 14), (10, 3), (15, 1), (3, 40), (20, 10), (25, 2)])]
    items += [(50, None), (51, ""), (2, texts[7]), (100, "nowhere to be found at all in any of these texts ever")]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs, benchmark).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert tuple(r)[1:] == by_hand(texts[r.doc_id], items), r
    # Split into many parts the benchmark finds the same.
    whole = {r.doc_id: r.benchmark_hits for r in benchmark_hits(docs, benchmark).collect()}
    parts = {r.doc_id: r.benchmark_hits for r in benchmark_hits(docs, benchmark, part_chars=400).collect()}
    assert whole == parts


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(spark.createDataFrame([], SCHEMA), none).collect() == []
    assert [r.contaminated for r in contamination(spark.createDataFrame([(1, "a")], "doc_id int, text string"), none).collect()] == [False]
