"""Toxicity by cumulative-link ordinal regression on the words of a text.

Features are the words that occur and the beginnings of longer words, which also cover
forms and compounds that the labelled texts don't have.

Texts are graded 0, 1, 2, ... by severity.  One weight per word is shared by all
grades; ordered thresholds cut the sum of a text's weights into grades:

    P(grade <= k) = sigmoid(threshold[k] - sum of weights)

The expected severity is the sum over k of P(grade > k).

The model is fitted on a bounded sample of labelled texts.  Only words whose
presence goes with the grade beyond chance take part.  Every text is then scored
whole, in place, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import split_words
from eventide.runtime import ship_package

# Labelled texts that the model is fitted on, at most about, and most words in it.
SAMPLE = 20_000
MAX_WORDS = 2_000
# A text is toxic if grade 1 or worse is at least this likely.
TOXIC = 0.5
PENALTY = 0.1


# Lengths, in bytes, of beginnings of longer words.
BEGINNINGS = (5, 6, 7, 8, 9)


def text_features(text: bytes | None) -> set[bytes]:
    """Words of a text, and the beginnings of longer words marked by a star."""
    words = set(split_words(text))
    return words.union(*({word[:n] + b"*" for word in words if len(word) > n} for n in BEGINNINGS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


@dataclass
class SeverityModel:
    """Weights of words and the ordered thresholds between grades."""

    thresholds: np.ndarray
    weights: dict[bytes, float] = field(default_factory=dict)

    def above(self, text: bytes | None) -> np.ndarray:
        """P(grade > k) for each threshold."""
        weight = self.weights.get
        total = sum(weight(word, 0.0) for word in text_features(text))
        return _sigmoid(total - self.thresholds)


def fit_thresholds_and_weights(grades: np.ndarray, rows: np.ndarray, columns: np.ndarray, width: int,
                               penalty: float = PENALTY, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Cumulative-link fit by accelerated gradient descent.

    Text ``rows[i]`` has the word ``columns[i]``; grades run from 0 without gaps.
    Thresholds stay in order because all but the first are sums of positive gaps.
    """
    n, cuts = len(grades), int(grades.max())
    share = np.array([(grades <= k).mean() for k in range(cuts)]).clip(1e-6, 1 - 1e-6)
    start = np.log(share / (1 - share))
    params = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3)), np.zeros(width)])
    widest = np.bincount(rows, minlength=n).max() if len(rows) else 0
    # Steps by parameter: a bound on the curvature, small for rare words.
    used = np.concatenate([np.ones(cuts), np.bincount(columns, minlength=width) / n])
    step, ahead, momentum = 1.0 / (0.5 * (widest + cuts) * used + penalty / n), params.copy(), 1.0
    low = np.maximum(grades - 1, 0)
    high = np.minimum(grades, cuts - 1)
    for _ in range(steps):
        gaps = np.exp(ahead[1:cuts])
        theta = ahead[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(rows, ahead[cuts:][columns], n)
        upto = np.where(grades < cuts, _sigmoid(theta[high] - total), 1.0)
        under = np.where(grades > 0, _sigmoid(theta[low] - total), 0.0)
        chance = np.maximum(upto - under, 1e-12)
        d_upto, d_under = upto * (1 - upto) / chance / n, under * (1 - under) / chance / n
        d_theta = np.bincount(low, d_under, cuts) - np.bincount(high, d_upto, cuts)
        d_first_gaps = np.concatenate([[d_theta.sum()], np.cumsum(d_theta[::-1])[::-1][1:] * gaps])
        slope = np.concatenate([d_first_gaps, np.bincount(columns, (d_upto - d_under)[rows], width)
                                + penalty / n * ahead[cuts:]])
        following = ahead - step * slope
        momentum, before = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2, momentum
        ahead = following + (before - 1) / momentum * (following - params)
        params = following
    return params[0] + np.concatenate([[0.0], np.cumsum(np.exp(params[1:cuts]))]), params[cuts:]


def _labelled_words(docs: DataFrame, grades: DataFrame, doc_id: str, text: str, sample: int) -> DataFrame:
    """Grade and distinct features of a bounded, repeatable sample of labelled texts."""
    known = grades.select(F.col(doc_id).alias("_id"), F.col("grade").cast("int").alias("_grade")).dropna()
    every = 1 + known.count() // sample
    some = known.where(F.pmod(F.xxhash64("_id"), F.lit(every)) == 0)

    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_features(t.as_py())) for t in texts], pa.list_(pa.binary()))

    # About ``sample`` rows of two numbers, so they can go to every task.
    return (docs.join(F.broadcast(some), F.col(doc_id) == F.col("_id"))
            .select(F.col("_grade").alias("grade"),
                    F.arrow_udf(distinct_words, "array<binary>")(F.col(text).cast("binary")).alias("words")))


def fit_severity(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 sample: int = SAMPLE, max_words: int = MAX_WORDS) -> SeverityModel:
    """Fit the model on the texts that ``grades`` (id, ``grade``) labels.

    A word takes part if the squared correlation of its presence with the grade,
    times the number of texts, is beyond what the best of all words would reach by
    chance.  Grades are taken in order and renumbered without gaps.  Without two
    different grades the model rates every text 0.
    """
    labelled = _labelled_words(docs, grades, doc_id, text, sample).checkpoint()
    levels = [r[0] for r in labelled.select("grade").distinct().orderBy("grade").collect()]
    if len(levels) < 2:
        return SeverityModel(np.array([np.inf]))
    n, s1, s2 = labelled.agg(F.count("*"), F.sum("grade"), F.sum(F.col("grade") * F.col("grade"))).first()
    words = labelled.select("grade", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").cast("double").alias("c"), F.sum("grade").cast("double").alias("s"))
    shared = (n * F.col("s") - F.col("c") * s1) ** 2 / (F.col("c") * (n - F.col("c")) * (n * s2 - s1 * s1)) * n
    chance = 2 * np.log(max(2, words.count())) + 6
    chosen = [bytes(r.word) for r in words.where((F.col("c") < n) & (shared > chance))
              .orderBy(shared.desc(), "word").limit(max_words).collect()]
    number = {word: i for i, word in enumerate(chosen)}

    def known(lists: pa.Array) -> pa.Array:
        return pa.array([[number[w] for w in words if w in number] for words in lists.to_pylist()], pa.list_(pa.int32()))

    table = labelled.select("grade", F.arrow_udf(known, "array<int>")("words").alias("known")).toPandas()
    rows = np.repeat(np.arange(n), table["known"].map(len).to_numpy())
    columns = np.concatenate([*table["known"], np.array([], np.int64)]).astype(np.int64)
    thresholds, weights = fit_thresholds_and_weights(
        np.searchsorted(levels, table["grade"].to_numpy()), rows, columns, len(chosen))
    return SeverityModel(thresholds, dict(zip(chosen, weights.tolist(), strict=True)))


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct of the expected ``severity`` and ``toxic_chance`` = P(grade > lowest)
    for a text column; null and empty texts are rated by the thresholds alone."""
    def rate(texts: pa.Array) -> pa.Array:
        above = np.array([model.above(t.as_py()) for t in texts]).reshape(len(texts), -1)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["severity", "toxic_chance"])

    return F.arrow_udf(rate, "struct<severity:double,toxic_chance:double>")(text.cast("binary"))


def rate_toxicity(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``toxicity``: severity and toxic_chance.  An
    existing column of that name is replaced; repeated rows are rated alike."""
    model = fit_severity(docs, grades, doc_id, text)
    return docs.withColumn("toxicity", severity(F.col(text), model))


def severity_grades(labels: DataFrame) -> DataFrame:
    """The mark ``toxic`` of ``labels`` as two grades, 0 and 1.  A table with finer
    grades can be used as it is."""
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity and verdict for every document."""
    ship_package(spark)
    grades = severity_grades(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rated = rate_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), grades)
    return rated.select("doc_id", "toxicity.*").withColumn("toxic", F.col("toxic_chance") >= TOXIC)
