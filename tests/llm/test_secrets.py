import hashlib

from eventide.llm.secrets import CANDIDATE, find_candidates, scan_secrets
from tests.llm.corpus import SCHEMA, made_up_rows


def made_up_value(i, size=40):
    """Not a real credential: digits of a hash of a number."""
    return hashlib.sha256(f"test {i}".encode()).hexdigest()[:size]


def findings(numbers):
    rows = []
    for i in numbers:
        rows += [(made_up_value(i), 'the token = "', '" here', f"s{i % 4}", 1), (made_up_value(-i), "fixed in commit ", " by us", f"s{i % 4}", 0),
                 (f"holiday_pictures_{i}_final", "see ", " for more", f"s{i % 4}", 0)]
    return rows


def test_held_out_findings(spark):
    train = spark.createDataFrame(findings(range(1, 200)), "candidate string, before string, after string, path string, is_secret int")
    rows, expected = made_up_rows(), set()
    for i, (value, before, after, path, secret) in enumerate(findings(range(200, 260))):
        rows.append((1000 + i, f"lead text {before}{value}{after}", None, path, None, None, None))
        if secret:
            expected.add((1000 + i, len(f"lead text {before}"), hashlib.sha256(value.encode()).hexdigest()))
    found = {(r.doc_id, r.start, r.secret_sha256) for r in scan_secrets(spark.createDataFrame(rows, SCHEMA), train).collect()}
    assert len(found & expected) >= 0.95 * len(expected)
    assert len(found - expected) <= 0.05 * len(expected)


def test_assigned_values_of_any_form_are_candidates(spark):
    # Made up for the test: none of these opens anything.
    texts = {'password = "Tr0ub4dor&3"': "Tr0ub4dor&3", "my password: hunter2hunter.": "hunter2hunter",
             "password='aB3!$#%xY9aB3!$#%xY9aB3!$#'": "aB3!$#%xY9aB3!$#%xY9aB3!$#", f"api_key={made_up_value(1)}": made_up_value(1),
             f"/a?token={made_up_value(2)}&page=2": made_up_value(2), '{"secret": "two words"}': "two words", "PASSWORD=x": "x",
             f"AWS_SECRET_ACCESS_KEY={made_up_value(3)}": made_up_value(3), "the key is here: now": None}
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {(r.doc_id, r.start, r.candidate) for r in find_candidates(docs).collect()}
    assert got == {(i, t.index(v), v) for i, (t, v) in enumerate(texts.items()) if v}


def test_places_of_candidates(spark):
    text = f"é {made_up_value(1)} and\n\n{made_up_value(2)} {made_up_value(1)}"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, made_up_value(3, 16)), (4, "0123456789012345678 abcdefghijklmnopqrst")]
    got = find_candidates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'p' as source")).collect()
    assert len(got) == 4
    assert all(text[r.start:r.start + 40] == r.candidate for r in got if r.doc_id == 1)
    assert CANDIDATE


def test_findings_of_one_kind_and_empty_tables(spark):
    schema = "candidate string, before string, after string, path string, is_secret int"
    docs = spark.createDataFrame([(1, f"token={made_up_value(1)}", "p")], "doc_id long, text string, source string")
    scan = lambda d, rows: [r.doc_id for r in scan_secrets(d, spark.createDataFrame(rows, schema)).collect()]
    some = findings(range(5))
    assert scan(docs, []) == scan(docs, [f for f in some if not f[4]]) == scan(docs.limit(0), some) == []
    assert scan(docs, [f for f in some if f[4]]) == [1]
