import re

from eventide.llm.repetition import judge_quality
from tests.llm.corpus import SCHEMA, made_up_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_chars(words, n):
    seen, marked = set(), [False] * len(words)
    for i in range(len(words) - n + 1):
        gram = tuple(words[i:i + n])
        if gram in seen:
            marked[i:i + n] = [True] * n
        seen.add(gram)
    return sum(len(w) for w, m in zip(words, marked, strict=True) if m)


def by_hand(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeat = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 1000 else set()
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeat), *(repeated_chars(words, n) for n in range(5, 11)))


def test_counts_equal_a_plain_count(spark):
    rows = made_up_rows()
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    for r in got:
        if r.doc_id is None:
            continue
        n = by_hand(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n[:5], r
        assert tuple(r[f"dup_{k}gram_chars"] for k in range(5, 11)) == n[5:], r
        failed = n[0] < 20 or 100 * n[4] > 30 * n[0]
        assert r.base_failed == failed and (not r.kept or not failed)


def test_repetitive_text_goes_and_varied_text_stays(spark):
    varied = " ".join(f"word{i}" for i in range(200))
    looped = " ".join(f"word{i % 23}" for i in range(200))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame([(1, varied), (2, looped)], "doc_id int, text string")).collect()}
    assert kept == {1: True, 2: False}


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []
