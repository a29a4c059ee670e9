import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm.substrings import frequent_minimisers, remove_copies, window_hashes
from tests.llm.corpus import SCHEMA, made_up_rows


def by_hand(texts, window=20):
    """Id to (words, removed, digest), windows looked up in corpus order."""
    seen, out = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        covered = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                covered.update(range(at, at + window))
            seen.add(key)
        kept = b" ".join(w for j, w in enumerate(words) if j not in covered)
        out[i] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    return out


def test_removed_words_equal_a_plain_search(spark):
    rows = [r for r in made_up_rows() if r[0] is not None]
    got = remove_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).withColumn(
        "digest", F.sha2(F.col("text").cast("binary"), 256)).collect()
    assert len(got) == len(rows)
    expected = by_hand({r[0]: r[1] for r in rows})
    assert {r.doc_id: (r.n_words, r.n_removed, r.digest) for r in got} == expected
    assert sum(n for _, n, _ in expected.values()) > 0


def test_frequent_phrase_is_spread_by_its_surroundings(spark):
    passages = [" ".join([*(f"a{i}x{j}" for j in range(19)), "the same phrase", *(f"b{i}x{j}" for j in range(19))]) for i in range(30)]
    texts = {n: " and ".join(passages[(n * k) % 30] for k in (1, 7, 11)) for n in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = {i: (words, removed) for i, (words, removed, _) in by_hand(texts).items()}
    texts_only = docs.select(F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id").alias("_key1"))
    assert len(frequent_minimisers(texts_only, 20, 100)) > 0 and len(frequent_minimisers(texts_only, 20, 10**6)) == 0
    for many in (0, 100, 10**6):
        assert {r.doc_id: (r.n_words, r.n_removed) for r in remove_copies(docs, many=many).collect()} == expected


def test_windows_are_remembered_from_batch_to_batch(spark):
    """Copies of a minimiser's windows in strings that come in several Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        test_removed_words_equal_a_plain_search(spark)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_null_ids_come_last_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(25))
    got = remove_copies(spark.createDataFrame([(None, text), (9, text)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {None: 25, 9: 0}
    assert remove_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_buckets_are_smaller_than_other_partitions(spark):
    from eventide.llm.substrings import copied_windows

    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert copied_windows(docs, window=2).rdd.getNumPartitions() == 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hashing_takes_little_memory():
    """A worker hashes a part of its texts at a time, with the same hashes."""
    rng = np.random.default_rng(5)
    texts = [b" ".join(b"w%d" % n for n in rng.integers(0, 1000, 400)) for _ in range(1200)]
    counts = np.full(len(texts), 381)
    window_hashes(pa.array(texts[:1]), counts[:1], 20)
    tracemalloc.start()
    try:
        hashes = window_hashes(pa.array(texts), counts, 20)
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
    alone = [window_hashes(pa.array([t]), counts[:1], 20) for t in texts[::100]]
    assert (np.concatenate(alone, axis=1) == hashes.reshape(2, len(texts), -1)[:, ::100].reshape(2, -1)).all()
