"""Small made-up documents with the cases that every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `_key1` string, n_words string"


def made_up_rows(seed: int = 7, n: int = 60) -> list[tuple]:
    """Random texts over few words, with copies, near copies, shared passages,
    repeated lines, null and empty texts, odd spaces, letters beyond ASCII, a long
    text, null ids and repeated rows.  The last two columns have names that
    operators use inside."""
    rnd = random.Random(seed)
    vocabulary = ["ant", "Bee", "cow", "dög", "eel", "fox", "gnu", "hen", "ibis", "jay", "kiwi", "lynx", "x1", "naïve", "Ox!"]
    words = lambda k: [rnd.choice(vocabulary) + rnd.choice(["", "", str(rnd.randrange(40))]) for _ in range(k)]
    passage = " ".join(words(30))
    texts = ["\n".join(" ".join(words(rnd.randrange(1, 14))) for _ in range(rnd.randrange(1, 8))) for _ in range(n)]
    for i in range(0, n, 5):
        texts[i] += "\n" + passage
    for i in range(1, n, 7):
        texts[i] = texts[0]
    for i in range(2, n, 9):
        texts[i] = texts[3] + " " + " ".join(words(1))
    texts += [None, None, "", "   \t\n ", "one", "one two", " ", " ".join(words(3000)), "a b " * 60, "same line here\n" * 9,
              "\x0bodd\x0c spaces\r\nand\ttabs  twice", "#*$%&|<> marks"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 11 else None, i, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[5], rows[6], (None, texts[8], None, None, None, None, None), (None, None, None, None, None, None, None)]
    rnd.shuffle(rows)
    return rows
