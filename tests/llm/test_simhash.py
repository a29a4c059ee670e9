import re

import numpy as np
import xxhash

from eventide.llm.simhash import fingerprint, link_fingerprints, near_duplicates
from tests.llm.corpus import SCHEMA, made_up_rows


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids, bits):
    """Smallest id reachable, by comparing all pairs."""
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    ids = sorted(texts)
    prints = [by_hand(texts[i]) for i in ids]
    assert prints == [fingerprint(None if texts[i] is None else texts[i].encode()) for i in ids]
    expected = dict(zip(ids, components(prints, ids, 3), strict=True))
    for r in got:
        if r.doc_id is not None:
            assert int(r.fingerprint, 16) == by_hand(texts[r.doc_id])
            assert r.component_id == expected[r.doc_id]


def test_links_connect_all_close_fingerprints(spark):
    """Chains and dense groups around random centres, more than one shard holds."""
    rnd = np.random.default_rng(3)
    centres = rnd.integers(0, 2**63, 3000, dtype=np.uint64)
    prints = [centres]
    for _ in range(3):
        flips = np.zeros(1500, np.uint64)
        for _ in range(2):
            flips |= np.uint64(1) << rnd.integers(0, 64, 1500, dtype=np.uint64)
        prints.append(prints[-1][:1500] ^ flips)
    values = np.unique(np.concatenate(prints))
    links = link_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")).toPandas()
    parent = {int(v): int(v) for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in zip(links["a"].to_numpy().view(np.uint64), links["b"].to_numpy().view(np.uint64), strict=True):
        parent[root(int(a))] = root(int(b))
    for i, v in enumerate(values):
        for other in values[i + 1:][np.bitwise_count(values[i + 1:] ^ v) <= 3]:
            assert root(int(v)) == root(int(other))
    roots = {}
    for v in values:
        roots.setdefault(root(int(v)), []).append(v)
    far = [m for m in roots.values() if len(m) == 2 and np.bitwise_count(m[0] ^ m[1]) > 3]
    assert not far


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_is_fitted_on_a_part_of_the_fingerprints(spark):
    from eventide.llm.simhash import sample_fingerprints

    assert 300 < len(sample_fingerprints(spark.range(1000).withColumnRenamed("id", "fingerprint"))) < 700
