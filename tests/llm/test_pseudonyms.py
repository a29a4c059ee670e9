import datetime as dt
import random
import re

from eventide.llm.pseudonyms import Feistel, luhn_digit, pseudonymise, replace_personal_data
from tests.llm.corpus import SCHEMA, made_up_rows

# Made up for the test: none of these belongs to a person.
TEXT = ("Write ann.lee7@post.example.org, card 4929348385146306 or 4929-3483-8514-6306 from 152.143.123.131### "
        "+1 (377) 555-0271 83.229.25.121 born 2024-02-29, paid 5.3.1999 to DE89 3704 0044 0532 0130 00, id 123-45-6789.")
CLEAN = "Version 1.2.3 at 12:30, 4785380592391138 items, 2024-02-30, 999.1.1.1, 40% of 1,000,000 and a@b"


def test_permutation_and_its_inverse():
    cipher = Feistel(b"key")
    for size in (1, 2, 3, 10, 97, 1000):
        images = [cipher.permute(i, size, "x") for i in range(size)]
        assert sorted(images) == list(range(size))
        assert [cipher.restore(i, size, "x") for i in images] == list(range(size))


def test_formats_links_and_way_back():
    cipher = Feistel(b"key")
    new, n = pseudonymise(TEXT, cipher.permute)
    assert n == 10
    shape = lambda t: re.sub("[a-z]", "a", re.sub(r"\d", "0", t))
    assert shape(new.replace("14.", "5.")) [:60] == shape(TEXT)[:60]
    cards = re.findall(r"\b\d{16}\b|\d{4}-\d{4}-\d{4}-\d{4}", new)
    assert cards[0] == cards[1].replace("-", "") and luhn_digit(cards[0][:-1]) == cards[0][-1]
    assert not set(re.findall(r"[\w.@-]{7,}", TEXT)) & set(re.findall(r"[\w.@-]{7,}", new)) - {"post.example.org"}
    assert pseudonymise(new, cipher.restore)[0] == TEXT
    assert pseudonymise(TEXT, Feistel(b"other").permute)[0] != new


def test_month_first_dates_and_phone_numbers_with_spaces():
    # Made up for the test.
    values = ["12/25/1999", "25/12/1999", "555 123 4567", "+1 555 123 4567"]
    cipher = Feistel(b"key")
    for value in values:
        new, n = pseudonymise(f"on {value}, then", cipher.permute)
        assert n == 1 and value not in new
        assert pseudonymise(new, cipher.restore)[0] == f"on {value}, then"
    assert pseudonymise("13/32/1999 and 12.25.1999", cipher.permute)[1] == 0


def replaced(value, move):
    new, n = pseudonymise(f"on {value}, then", move)
    assert n == 1, value
    return new[3:-6]


def test_pseudonyms_are_valid_distinct_linked_and_restored():
    """Thousands of made-up values of each kind, each in several notations."""
    draw, cipher = random.Random(3), Feistel(b"key")
    day = lambda: dt.date.fromordinal(draw.randrange(dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()))
    ssn = lambda: (draw.choice([n for n in range(1, 900) if n != 666]), draw.randrange(1, 100), draw.randrange(1, 10_000))
    phone = lambda: (draw.randrange(200, 1000), draw.randrange(200, 1000), draw.randrange(10_000))
    iso = lambda t: tuple(map(int, t.split("-")))
    numbers = lambda t: re.sub(r"\D", "", t)[-10:]
    slashes = lambda d: f"{d.month}/{d.day}/{d.year}" if d.day > 12 else f"{d.day}/{d.month}/{d.year}"
    kinds = [
        (day, [str, lambda d: f"{d.day:02d}.{d.month:02d}.{d.year}", lambda d: f"{d.day}.{d.month}.{d.year}", slashes],
         [iso, lambda t: iso("-".join(t.split(".")[::-1])), lambda t: iso("-".join(t.split(".")[::-1])),
          lambda t: (int(t.split("/")[2]), *(lambda a, b: (a, b) if b > 12 else (b, a))(*map(int, t.split("/")[:2])))],
         lambda v: dt.date(*v)),
        (ssn, [lambda v: "%03d-%02d-%04d" % v], [iso], lambda v: 0 < v[0] < 900 and v[0] != 666 and v[1] and v[2]),
        (phone, [lambda v: "+1%03d%03d%04d" % v, lambda v: "+1 %03d %03d %04d" % v, lambda v: "(%03d) %03d-%04d" % v, lambda v: "%03d.%03d.%04d" % v],
         [numbers] * 4, lambda v: v[0] > "1" and v[3] > "1"),
        (phone, [lambda v: "+49%03d%03d%04d" % v, lambda v: "+49 %03d %03d%04d" % v], [lambda t: t[:3] + numbers(t)] * 2, lambda v: v[:3] == "+49"),
    ]
    for make, forms, reads, valid in kinds:
        values, images = {make() for _ in range(2000)}, set()
        for value in values:
            written = [form(value) for form in forms]
            new = [replaced(w, cipher.permute) for w in written]
            assert [replaced(n, cipher.restore) for n in new] == written
            meant = {read(n) for read, n in zip(reads, new, strict=True)}
            assert len(meant) == 1 and all(valid(m) for m in meant), (written, new)
            images |= meant
        assert len(images) == len(values)


def test_what_fails_its_check_stays():
    assert pseudonymise(CLEAN, Feistel(b"key").permute) == (CLEAN, 0)


def test_table(spark):
    rows = made_up_rows() + [(900, TEXT, None, None, None, None, None), (901, TEXT, None, None, None, None, None)]
    got = replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key")
    assert got.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "_key1", "n_words"]
    found = {r.doc_id: (r.text, r.n_replaced) for r in got.collect()}
    assert found[900] == found[901] and found[900][1] == 10
    assert all(found[r[0]] == (r[1], 0) for r in rows if r[0] is not None and r[0] < 900 and r[1] is not None)
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "key").collect() == []
