"""Quality rules from repetition coverage.

How much of a text's own material is said again?  For several n-gram lengths
the rule measures the characters inside word n-grams that already occurred in
the same text, and the characters of lines that already occurred.  Rolling
hashes over whole blocks of texts find the repeats; every length only looks at
places where the next shorter n-gram was repeated too.

Texts are judged one by one, so nothing is shuffled and a frequent source or
text costs no more than any other row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import blocks, byte_runs, find_words, mix, run_hashes
from eventide.runtime import ship_package

# Largest share of a text's characters that may lie in repeated n-grams of each
# length, and in repeated lines (published rules for web text).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
# Base rules: fewest words, and most words (percent) in repeated windows.
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = [f"dup_{n}gram_chars" for n in NGRAM_LIMITS] + ["dup_line_chars"]
_TYPE = "struct<" + ",".join([f"{c}:bigint" for c in _COUNTS + _SHARES]) + ">"


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and did it occur earlier?"""
    repeated, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.searchsorted(twice, keys)
        repeated = twice[np.minimum(at, len(twice) - 1)] == keys
        where = np.flatnonzero(repeated)
        _, firsts = np.unique(at[where], return_index=True)
        later[where] = True
        later[where[firsts]] = False
    return repeated, later


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Marks the words inside windows of ``length`` words at ``starts``."""
    edge = np.bincount(starts, minlength=n + length + 1) - np.bincount(starts + length, minlength=n + length + 1)
    return np.cumsum(edge)[:n] > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for every text of a block of UTF-8 values."""
    w = find_words(texts)
    n, owner = len(w.starts), w.owner
    character = (w.data & 0xC0) != 0x80
    chars_before = np.concatenate([[0], np.cumsum(character, dtype=np.int64)])
    chars = chars_before[w.ends] - chars_before[w.starts]
    out = {"n_words": w.counts, "word_chars": _per_text(chars, w.first), "n_symbols": _per_text(_SYMBOL[w.data], w.offsets)}

    # Lines are cut at each line feed and at the edges of texts.
    breaks = np.flatnonzero(w.data == 0x0A)
    begins = np.sort(np.concatenate([w.offsets[:-1], breaks + 1]))
    finish = np.sort(np.concatenate([w.offsets[1:], breaks]))
    low, high = np.searchsorted(w.starts, begins), np.searchsorted(w.starts, finish)
    filled = high > low
    begins, finish, low, high = begins[filled], finish[filled], low[filled], high[filled]
    line_owner = owner[low] if n else low
    _, again = _seen_before(byte_runs(w.data, begins, finish) ^ mix(line_owner.astype(np.uint64)))
    out["n_dup_lines"] = np.bincount(line_owner[again], minlength=len(texts))
    before = np.concatenate([[0], np.cumsum(chars)])
    out["dup_line_chars"] = np.bincount(line_owner[again], (before[high] - before[low])[again], len(texts)).astype(np.int64)

    words = byte_runs(w.data, w.starts, w.ends)
    left = w.first[1:][owner] - np.arange(n)          # words from here to the end of the text
    place, repeat_words = np.arange(n), np.zeros(n, dtype=bool)
    for length in NGRAM_LIMITS:
        place = place[left[place] >= length]
        keys = run_hashes(words, place, place + length) ^ mix(owner[place].astype(np.uint64))
        repeated, again = _seen_before(keys)
        if length == WINDOW_WORDS:
            repeat_words = _covered(place[repeated], length, n)
        out[f"dup_{length}gram_chars"] = _per_text(chars * _covered(place[again], length, n), w.first)
        place = place[repeated]
    out["n_repeat_words"] = _per_text(repeat_words, w.first)
    return out


def _measure(texts: pa.Array) -> pa.Array:
    parts = []
    for block in blocks(texts):
        got = measure(block)
        parts.append(pa.StructArray.from_arrays(
            [pa.array(np.asarray(got[c], dtype=np.int64)) for c in _COUNTS + _SHARES], _COUNTS + _SHARES))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(c, pa.int64()) for c in _COUNTS + _SHARES]))


def repetition(text: Column) -> Column:
    """Struct of counts for one text column: words, their characters, symbol
    characters, repeated lines, words in repeated windows, and the characters
    inside repeated n-grams of each length and inside repeated lines."""
    return F.arrow_udf(_measure, _TYPE)(text.cast("binary"))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the id, the counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words
    in repeated 8-word windows; ``kept`` is false for those and for texts whose
    repetition coverage exceeds a limit.  Null and empty texts have no words and
    fail; repeated rows are judged alike; other columns are not returned.
    """
    # One evaluation of the Python function, however often its fields are read.
    found = docs.select(F.col(doc_id), repetition(F.col(text)).alias("_m")).select(doc_id, "_m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    repetitive = F.lit(False)
    for name, limit in zip(_SHARES, [*NGRAM_LIMITS.values(), LINE_LIMIT], strict=True):
        repetitive |= F.col(name) > limit * F.col("word_chars")
    return found.select(doc_id, *_COUNTS, failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"), *_SHARES)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and the verdict for every document."""
    ship_package(spark)
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
