"""Scan for secrets with a random forest that removes false positives.

Long runs of letters and digits are candidates, and whatever is assigned to a name like
password, token or key: secrets, but also check sums, identifiers and file names.  A forest trained on labelled findings tells
them apart by length, changes between kinds of characters, the share of characters in
dictionary words, the document's path and the neighbouring words.

The scan is built from SQL functions and Spark's own forest, so it runs inside the
JVM.  Documents are searched in place; only candidates are shuffled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import KEY, content_key

# Names of secrets, with what may follow in the name: api_key, tokens, secret_access_key, password2.
_NAME = r"(?i:password|passwd|passphrase|passcode|pwd|secret|token|key|credential)s?(?:[_-][A-Za-z0-9_-]{1,20}|[0-9]{1,3})?"
_MARKS = r"""["'=:> \t]{0,5}"""
# A value of any length and characters: up to the closing quote, or else up to a space,
# the next URL parameter, a tag or closing punctuation.
_ASSIGNED = (rf"""(?<=[=:]{_MARKS})(?<={_NAME}["']?[ \t]{{0,3}}[=:]{_MARKS})(?![\s"'=:>])"""
             r"""(?:(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')"""
             r"""|(?:(?!&\w+=|["'<>](?:\W|\z)|<\w|[.,;:)\]}"']+(?:\s|\z))\S)++)""")
# 16 or more characters of keys and tokens, with a digit and a letter among them, that
# don't begin with the name of a value.
_RUN = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z0-9+/_=-]{16})"
        rf"""(?![A-Za-z0-9+/_=-]*{_NAME}=[^\s"'=:>])[A-Za-z0-9+/_=-]++""")
CANDIDATE = f"{_ASSIGNED}|{_RUN}"
NEAR_CHARS = 60
NEAR_WORDS = 3
# The dictionary has the words of at least one document in so many.  It has no more
# words than this many documents of average length.
DICTIONARY_SHARE = 500
SECRET = 0.5
SEED = 42

_MEASURES = {
    "size": lambda c: F.length(c),
    # Changes between small letters, capitals, digits and other characters.
    "changes": lambda c: F.length(F.regexp_replace(
        F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c"), "[^abc]+", "d")) / F.length(c),
    "digits": lambda c: F.regexp_count(c, F.lit("[0-9]")) / F.length(c),
    "capitals": lambda c: F.regexp_count(c, F.lit("[A-Z]")) / F.length(c),
    "marks": lambda c: F.regexp_count(c, F.lit("[^A-Za-z0-9]")) / F.length(c),
    "hexadecimal": lambda c: c.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("int"),
    "variety": lambda c: F.size(F.array_distinct(F.split(c, ""))) / F.length(c),
}


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: the document's ``doc_id`` and ``path``, ``start`` (place of
    its first character, from 0), the ``candidate`` and the text ``before`` and ``after``
    it.  Null and empty texts have none; rows equal in id and text count once."""
    pieces, found = F.split(F.col(text), CANDIDATE), F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0))
    rows = (docs.where(F.col(text).rlike(CANDIDATE))
            .select(F.col(doc_id).alias("doc_id"), F.col(path).alias("path"), *content_key(doc_id, text),
                    pieces.alias("_pieces"), found.alias("_found")))
    cut = F.transform("_found", lambda c, i: F.struct(
        c.alias("candidate"), F.length(F.get("_pieces", i)).alias("_gap"), F.right(F.get("_pieces", i), F.lit(NEAR_CHARS)).alias("before"),
        F.left(F.get("_pieces", i + 1), F.lit(NEAR_CHARS)).alias("after")))
    rows = rows.select("doc_id", "path", *KEY, F.posexplode(cut).alias("_number", "_c")).select("doc_id", "path", *KEY, "_number", "_c.*")
    so_far = Window.partitionBy(*KEY).orderBy("_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("_gap") + F.length("candidate")).over(so_far)
    return (rows.dropDuplicates([*KEY, "_number"])
            .select("doc_id", "path", (end - F.length("candidate")).alias("start"), "candidate", "before", "after"))


def build_dictionary(docs: DataFrame, text: str = "text", share: int = DICTIONARY_SHARE) -> DataFrame:
    """Column ``word``: the lower-cased words (a-z, 3 letters or more) that occur in at
    least one of ``share`` documents."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(F.col(text)), "[^a-z]+"))).alias("word")).where("length(word) > 2")
    return words.groupBy("word").count().where(F.col("count") * share >= docs.count()).select("word")


def measure_candidates(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the columns that the forest looks at."""
    candidates = candidates.withColumns({name: f(F.col("candidate")).cast("double") for name, f in _MEASURES.items()})
    parts = (candidates.select("candidate").distinct()
             .select("candidate", F.explode(F.split(F.lower("candidate"), "[^a-z]+")).alias("word")))
    known = parts.join(dictionary, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("_known"))
    words = lambda c: F.regexp_extract_all(F.lower(F.coalesce(F.col(c), F.lit(""))), F.lit("([a-z0-9]+|[=:])"), F.lit(0))
    marked = lambda mark, items: F.transform(items, lambda w: F.concat(F.lit(mark), w))
    last = F.slice(F.reverse(words("before")), 1, NEAR_WORDS)
    return (candidates.join(known, "candidate", "left")
            .withColumn("dictionary", F.coalesce("_known", F.lit(0)) / F.length("candidate")).drop("_known")
            .withColumn("near", F.concat(marked("<", last), marked(">", F.slice(words("after"), 1, NEAR_WORDS)), marked("/", words("path")))))


def train_forest(findings: DataFrame, dictionary: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """Fit the forest on labelled findings: ``candidate``, ``before``, ``after``, ``path``
    and ``is_secret`` (0 or 1)."""
    rows = measure_candidates(findings.where("candidate is not null and is_secret is not null"), dictionary)
    return Pipeline(stages=[
        HashingTF(inputCol="near", outputCol="near_words", numFeatures=512, binary=True),
        VectorAssembler(inputCols=[*_MEASURES, "dictionary", "near_words"], outputCol="features"),
        RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.2", seed=SEED),
    ]).fit(rows.withColumn("is_secret", F.col("is_secret").cast("double")))


def scan_secrets(docs: DataFrame, findings: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per secret: ``doc_id``, ``start``, ``length``, the ``secret_sha256`` (the
    secret itself is not repeated) and the forest's ``chance``.  Candidates that the
    forest takes for false positives are left out.

    A forest needs findings of both kinds.  Where all are secrets, so is every candidate;
    without labelled secrets nothing is reported.  Further columns of ``docs`` are not
    looked at, whatever their names."""
    candidates = find_candidates(docs, doc_id, text, path).checkpoint()
    kinds = {r[0] for r in findings.where("candidate is not null").select(F.col("is_secret").cast("int")).distinct().collect()} - {None}
    if kinds == {0, 1}:
        dictionary = build_dictionary(docs, text).checkpoint()
        rated = train_forest(findings, dictionary).transform(measure_candidates(candidates, dictionary))
        chance: Column = vector_to_array("probability")[1]
    else:
        rated, chance = candidates, F.lit(float(kinds == {1}))
    return (rated.select("doc_id", "start", F.length("candidate").alias("length"),
                         F.sha2(F.col("candidate").cast("binary"), 256).alias("secret_sha256"), chance.alias("chance"))
            .where(F.col("chance") >= SECRET))
