from eventide.llm.lines import remove_repeated_lines
from tests.llm.corpus import SCHEMA, made_up_rows


def by_hand(texts):
    """Deletes every run of lines that occurs earlier, trying all runs."""
    sequences = {i: [(n, line) for n, line in enumerate((t or "").split("\n")) if line.encode().split()] for i, t in texts.items()}
    seen, out = set(), {}
    for i in sorted(texts):
        lines, gone = sequences[i], set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if run in seen:
                    gone.update(range(lines[a][0], lines[b - 1][0] + 1))
                # Runs that start here come before those that start later.
            seen.update(tuple(line for _, line in lines[a:b]) for b in range(a + 1, len(lines) + 1))
        out[i] = None if texts[i] is None else "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)
    return out


def test_left_lines_equal_a_plain_search(spark):
    rows = made_up_rows()
    short = ["a b c", "d e f g", "h i", "j k l m", "n o", "p q r s t u v w x y z"]
    for i, picks in enumerate([(0, 1, 2, 3, 4), (1, 2, 3), (0, 1), (2, 3, 4), (5, 0, 1, 2), (3, 4, 5), (0, 1, 2, 3, 4, 5), (0, 0, 0, 0, 0, 0)]):
        rows.append((500 + i, "\n".join(short[p] for p in picks), None, None, None, None, None))
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "_key1", "n_words", "lines_removed", "runs_removed"]
    got = got.collect()
    assert len(got) == len(rows)
    expected = by_hand({r[0]: r[1] for r in rows if r[0] is not None})
    for r in got:
        if r.doc_id is not None:
            assert r.text == expected[r.doc_id], r.doc_id
    assert sum(r.lines_removed for r in got) > 20


def test_short_lines_are_deleted_too(spark):
    texts = {1: "Share\nfirst text", 2: "second text\nShare\n\nRead more here", 3: "Read more here\nthird text\nShare\nthird text", 4: "Share"}
    got = remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.text for r in got} == by_hand(texts)
    assert {r.doc_id: r.lines_removed for r in got} == {1: 0, 2: 1, 3: 3, 4: 1}


def test_runs_say_where_they_stood_first(spark):
    """Thirteen lines with an empty one among them are copied whole; a shorter piece of them
    stood elsewhere before."""
    lines = [f"line {n}" for n in range(13)]
    lines.insert(6, "")
    texts = {1: "line 3\nline 4\nother", 2: "\n".join(["start", *lines, "end"]), 3: "\n".join(["new", *lines, "last", "start"]), 4: "x\n" * 300}
    got = remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.text for r in got} == by_hand(texts)
    runs = {r.doc_id: [tuple(x) for x in r.runs_removed] for r in got}
    assert runs == {1: [], 2: [(4, 2, 1, 0)], 3: [(1, 13, 2, 1), (16, 1, 2, 0)], 4: [(n, 256, 4, 0) for n in range(1, 45)]}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
