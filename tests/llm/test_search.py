import math
import random
import re
from collections import Counter

import numpy as np

from eventide.llm.search import first_best, rank_documents
from tests.llm.corpus import SCHEMA, made_up_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    bags = [(i, Counter(terms_of(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for (doc, bag), size in zip(bags, sizes, strict=True):
            m = 25 + (75 * size * n) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * bag[t]) // (1000 * bag[t] + 8 * m))
                        for t in terms_of(text) if bag[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if null else doc, -score) for rank, (score, null, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_equals_brute_force(spark):
    rows = made_up_rows()
    rnd = random.Random(5)
    items = [(i, " ".join(rnd.choice(["ant", "BEE", "dög", "fox7", "gnu12", "x1", "Ox!", "the", "ibis-3", "same line here"]) for _ in range(rnd.randrange(1, 30))))
             for i in range(40)] + [(90, ""), (91, None), (92, "nothing-like-it"), (93, "one two two")]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items + items[:2], "item_id long, text string")
    order = lambda found: sorted(found, key=lambda r: (r[0], r[1]))
    for k, part_chars in ((10, 10**6), (3, 700)):
        got = rank_documents(docs.repartition(5), benchmark, k=k, part_chars=part_chars)
        assert order(map(tuple, got.collect())) == order(brute_force([(r[0], r[1]) for r in rows], items, k))


def test_many_copies_and_ties(spark):
    """Copies far beyond the number of places, whose ids interleave with another bag of the same score."""
    rows = [(i, "fox den" if i % 3 else "fox run") for i in range(3000)] + [(5000 + i, f"word{i}") for i in range(4000)]
    items = [(1, "fox"), (2, "den"), (3, "fox fox word7")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, rank_documents(docs, benchmark).collect()))
    assert got == brute_force(rows, items, 10)
    assert [r[2] for r in got if r[0] == 1] == list(range(10))


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "fox"), ("a", "fox"), ("c", None), ("d", "hen " * 200_000)], "name string, text string")
    items = spark.createDataFrame([("q", "fox hen")], "item_id string, text string")
    got = rank_documents(docs, items, doc_id="name").collect()
    assert [r.doc_id for r in sorted(got, key=lambda r: r.rank)][-2:] == ["a", "b"] and len(got) == 3
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text is null"), items)):
        assert rank_documents(d, i, doc_id="name").count() == 0


def test_first_best():
    assert first_best(np.array([0, 5, 7, 5, 5]), 3).tolist() == [2, 1, 3]
    assert first_best(np.array([0, 0, 1, 0]), 3).tolist() == [2]
    assert first_best(np.array([0, 4]), 3).tolist() == [1]
