import math

from pyspark.sql import functions as F

from eventide.llm.mixing import invert_demand, mix, training_mix
from tests.llm.corpus import SCHEMA, made_up_rows


def targets_by_hand(sizes, weights, budget, most):
    """Share by weight, cap, and share what is over again until nothing is."""
    left, target, open_ = budget * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while open_ and left > 1e-9:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if target[s] + unit * weights[s] >= most * sizes[s]}
        if not over:
            for s in open_:
                target[s] += unit * weights[s]
            break
        # Capped sources leave; the others start again with what remains.
        for s in over:
            target[s], left = most * sizes[s], left - most * sizes[s]
        open_ -= over
    return target


def test_targets_and_taken_words(spark):
    rows = made_up_rows(n=200)
    got = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[3] for r in rows}
    sizes, largest, taken, target = {}, {}, {}, {}
    for r in rows:
        n = len((r[1] or "").encode().split())
        sizes[r[3]] = sizes.get(r[3], 0) + n
        largest[r[3]] = max(largest.get(r[3], 0), n)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected = targets_by_hand(sizes, weights, 1.5, 2)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.taken <= 2 * r["size"] and r.taken == r["size"] * len(r.positions)
        assert math.isclose(r.target, expected[s], rel_tol=1e-9)
        taken[s], target[s] = taken.get(s, 0) + r.taken, r.target
        assert all(0 <= p <= 1 for p in r.positions) and list(r.positions) == sorted(r.positions)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    again = mix(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_position_inverts_demand(spark):
    """Demand up to the position is the share asked for, also for flat weights."""
    cases = [(s / 10, a, b) for s in range(11) for a, b in ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0), (0.0, 2.0), (2.0, 0.0))]
    got = spark.createDataFrame(cases, "s double, a double, b double").select(
        "*", invert_demand(F.col("s"), F.col("a"), F.col("b")).alias("t")).collect()
    for r in got:
        assert math.isclose(r.a * r.t + (r.b - r.a) * r.t ** 2 / 2, r.s * (r.a + r.b) / 2, abs_tol=1e-9)


def test_order_and_empty_table(spark, sf0001):
    first = [r.positions[0] if r.positions else 2 for r in training_mix(spark, sf0001).collect()]
    assert first == sorted(first)
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
