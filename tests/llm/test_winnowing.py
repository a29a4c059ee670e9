import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.llm.winnowing import fingerprint, likeness, winnow, write_out
from tests.llm.corpus import SCHEMA, made_up_rows


def picks(text, gram, match):
    """Winnowing as defined, window by window, on the hashes that single runs have."""
    gram = min(gram, len(text))
    hashes = [int(winnow(text[at:at + gram], gram, gram)[0][0]) for at in range(len(text) - gram + 1)] if text else []
    size, out = min(match - gram + 1, len(hashes)), []
    for at in range(len(hashes) - size + 1 if hashes else 0):
        place = max(range(at, at + size), key=lambda i: (-hashes[i], i))
        if not out or out[-1] != (hashes[place], place):
            out.append((hashes[place], place))
    return out


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="ab é😀\n", max_size=60), st.integers(1, 6), st.integers(0, 9))
def test_picks_smallest_and_rightmost(text, gram, extra):
    hashes, places = winnow(text, gram, gram + extra)
    assert list(zip(hashes.tolist(), places.tolist(), strict=True)) == picks(text, gram, gram + extra)


def test_shared_passages_are_always_found():
    rnd = random.Random(3)
    letters = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    for _ in range(200):
        passage = letters(80)
        one, other = (letters(rnd.randrange(300)) + passage + letters(rnd.randrange(300)) for _ in range(2))
        (h1, p1), (h2, p2) = winnow(one), winnow(other)
        shared = set(h1.tolist()) & set(h2.tolist())
        assert shared
        at = p1[h1.tolist().index(next(iter(shared)))]
        assert one[at:at + 20] in other


def test_columns_over_odd_documents(spark):
    docs = spark.createDataFrame([*made_up_rows(), (900, "x" * 3_000_000, None, None, None, None, None)], SCHEMA)
    docs = docs.withColumn("f", fingerprint(F.col("text")))
    rows = docs.select("text", "f", write_out(F.col("f")).alias("w"), likeness(F.col("f"), F.col("f")).alias("same"),
                       likeness(F.col("f"), F.array().cast("array<struct<hash:bigint,position:bigint>>")).alias("none")).collect()
    by_text = {}
    for r in rows:
        hashes, places = winnow(r.text or "")
        assert [(p.hash, p.position) for p in r.f] == list(zip(hashes.tolist(), places.tolist(), strict=True))
        assert by_text.setdefault(r.text, r.w) == r.w and r.same == 1.0 and r.none == (0.0 if r.text else 1.0)
        assert len(r.w.split()) == len(r.f)
    assert docs.limit(0).count() == 0
