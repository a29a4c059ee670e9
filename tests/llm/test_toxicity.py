import random

import numpy as np

from eventide.llm.toxicity import fit_severity, fit_thresholds_and_weights, rate_toxicity
from tests.llm.corpus import SCHEMA, made_up_rows


def graded(seed, n=900):
    """Made-up texts of plain words; 'grim' raises the grade by one, 'vile' by two."""
    rnd, rows = random.Random(seed), []
    for i in range(n):
        words = [f"plain{rnd.randrange(300)}" for _ in range(rnd.randrange(5, 60))]
        grade = rnd.choice([0, 0, 0, 1, 2, 3])
        words += {0: [], 1: ["grim"], 2: ["vile"], 3: ["grim", "vile"]}[grade]
        rnd.shuffle(words)
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_grades(spark):
    train, test = graded(1), graded(2)
    docs = spark.createDataFrame([(i, t) for i, t, _ in train], "doc_id long, text string")
    model = fit_severity(docs, spark.createDataFrame([(i, g) for i, _, g in train], "doc_id long, grade int"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    error = [abs(model.above(t.encode()).sum() - g) for _, t, g in test]
    assert np.mean(error) < 0.2
    assert np.mean([(model.above(t.encode())[0] >= 0.5) == (g > 0) for _, t, g in test]) > 0.99


def test_gradient_fit_reaches_the_optimum():
    """No small step from the solution lowers the penalised loss."""
    rnd = np.random.default_rng(5)
    x = rnd.random((200, 3)) < 0.4
    grades = np.clip((x @ [1, 1, 0] + rnd.normal(0, 0.7, 200)).round(), 0, 2).astype(int)
    rows, columns = np.nonzero(x)
    theta, weights = fit_thresholds_and_weights(grades, rows, columns, 3, steps=3000)

    def loss(theta, weights):
        upto = 1 / (1 + np.exp(-(theta[None, :] - (x @ weights)[:, None])))
        chance = np.diff(np.hstack([np.zeros((200, 1)), upto, np.ones((200, 1))]), axis=1)
        return -np.log(chance[np.arange(200), grades]).sum() + 0.05 * (weights ** 2).sum()

    best = loss(theta, weights)
    for i in range(5):
        for step in (-0.02, 0.02):
            moved = np.concatenate([theta, weights])
            moved[i] += step
            assert loss(moved[:2], moved[2:]) >= best - 1e-6


def test_odd_rows_and_missing_labels(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, grade int")
    got = rate_toxicity(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.toxicity.severity <= 1 for r in got)
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert {r.toxicity.severity for r in rate_toxicity(docs, none).collect()} == {0.0}
    assert rate_toxicity(spark.createDataFrame([], SCHEMA), labels).collect() == []
