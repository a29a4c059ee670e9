"""Personal data replaced by format-preserving pseudonyms.

Card numbers, bank accounts, phone numbers, social security numbers, IP addresses,
dates and e-mail names are found by form and checked (check digits, ranges,
calendar).  Each is then permuted within the set of values of the same format by
a keyed Feistel network: a card number stays a valid card number of the same
issuer, a date a date.  Equal values get equal pseudonyms in every document, however
they are written, so records stay linked, and different values stay different.  Only
holders of the key can go back.

Phone numbers are compared by country and digits, North American ones with or without
their country code.  Dates are compared by day.  They keep whether day and month have one
digit or two, and whether the day is above 12, so that a pseudonym is read in the same
order as the date was.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import secrets
import warnings
from bisect import bisect_left
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.runtime import ship_package

# Session setting with the key; pseudonyms are only as secret as it is.
KEY_CONF = "eventide.pseudonyms.key"
ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)
# Country codes of two digits; besides 1 and 7, all others have three.
SHORT_CODES = {20, 27, 30, 31, 32, 33, 34, 36, 39, 40, 41, 43, 44, 45, 46, 47, 48, 49, 51, 52, 53, 54, 55, 56, 57, 58,
               60, 61, 62, 63, 64, 65, 66, 81, 82, 84, 86, 90, 91, 92, 93, 94, 95, 98}

DIGITS = "0123456789"
_CLASSES = (DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Feistel:
    """Keyed permutation of the whole numbers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _noise(self, label: str, turn: int, value: int) -> int:
        text = f"{label}/{turn}/{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key).digest(), "big")

    def permute(self, value: int, size: int, label: str) -> int:
        """The image of ``value``; ``label`` names the format, so that formats of
        equal size are permuted independently.  Images outside the range are
        permuted again until one lies in it."""
        if size < 2:
            return value
        left_size = math.isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        while True:
            left, right = divmod(value, right_size)
            for turn in range(0, ROUNDS, 2):
                left = (left + self._noise(label, turn, right)) % left_size
                right = (right + self._noise(label, turn + 1, left)) % right_size
            value = left * right_size + right
            if value < size:
                return value

    def restore(self, value: int, size: int, label: str) -> int:
        """The number whose image is ``value``."""
        if size < 2:
            return value
        left_size = math.isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        while True:
            left, right = divmod(value, right_size)
            for turn in reversed(range(0, ROUNDS, 2)):
                right = (right - self._noise(label, turn + 1, left)) % right_size
                left = (left - self._noise(label, turn, right)) % left_size
            value = left * right_size + right
            if value < size:
                return value


Move = Callable[[int, int, str], int]


def permute_among(move: Move, text: str, sets: list[str], label: str) -> str:
    """Permute ``text`` among the texts with a character of the same set in each place.
    ``move`` is a method of a Feistel network."""
    number, size = 0, 1
    for ch, of in zip(text, sets, strict=True):
        number, size = number * len(of) + of.index(ch), size * len(of)
    number = move(number, size, f"{label}:{''.join(of[0] for of in sets)}")
    out = []
    for of in reversed(sets):
        number, at = divmod(number, len(of))
        out.append(of[at])
    return "".join(reversed(out))


def permute_characters(move: Move, text: str, label: str) -> str:
    """Permute ``text`` among the texts with a digit, small or capital letter in
    the same places; other characters stay."""
    return permute_among(move, text, [next((c for c in _CLASSES if ch in c), ch) for ch in text], label)


def luhn_digit(digits: str) -> str:
    """Check digit that completes a card number."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    """Two check digits of a bank account number."""
    digits = "".join(str(int(ch, 36)) for ch in account + country + "00")
    return f"{98 - int(digits) % 97:02d}"


def _refill(shape: str, characters: str) -> str:
    """``characters`` with the separators of ``shape``."""
    source = iter(characters)
    return "".join(next(source) if ch.isalnum() else ch for ch in shape)


def _card(move: Move, found: str) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = digits[:6] + permute_characters(move, digits[6:-1], "card" + digits[:6])
    return _refill(found, body + luhn_digit(body))


def _iban(move: Move, found: str) -> str | None:
    value = found.replace(" ", "")
    country, check, account = value[:2], value[2:4], value[4:]
    if iban_check(country, account) != check:
        return None
    account = permute_characters(move, account, "iban" + country)
    return _refill(found, country + iban_check(country, account) + account)


def _address(move: Move, found: str) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    number = move(int.from_bytes(bytes(parts), "big"), 2**32, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def _looks(day: dt.date) -> tuple[bool, bool, bool]:
    """What a date keeps: digits of day and month, and whether the day could be a month."""
    return day.day < 10, day.month < 10, day.day > 12


@cache
def _alike(looks: tuple[bool, bool, bool]) -> list[dt.date]:
    """All dates that look so."""
    days = map(dt.date.fromordinal, range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1))
    return [day for day in days if _looks(day) == looks]


def _date(move: Move, found: str) -> str | None:
    """Year first with dashes, day first with dots or slashes, or month first with
    slashes if it can't be day first."""
    parts, mark = re.split(r"\D", found), re.search(r"\D", found)[0]
    order = [0, 1, 2] if len(parts[0]) == 4 else [2, 1, 0]      # places of year, month and day
    if mark == "/" and int(parts[1]) > 12:
        order = [2, 0, 1]
    try:
        day = dt.date(*(int(parts[at]) for at in order))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    alike = _alike(_looks(day))
    new = alike[move(bisect_left(alike, day), len(alike), f"date{_looks(day)}")]
    out = list(parts)
    for at, value in zip(order, (new.year, new.month, new.day), strict=True):
        out[at] = f"{value:0{len(parts[at])}d}"
    return mark.join(out)


def _phone(move: Move, found: str) -> str | None:
    """Country code and digit count stay, and so does whether the number, and in North
    America its exchange, starts with 0 or 1, as no valid one does."""
    digits = re.sub(r"\D", "", found)
    if not 9 <= len(digits) <= 15:
        return None
    if not found.startswith("+"):
        code, number = "1", digits
    else:
        code = digits[:1 if digits[0] in "17" else 2 if int(digits[:2]) in SHORT_CODES else 3]
        number = digits[len(code):]
    starts = [0, 3] if code == "1" and len(number) == 10 else [0]
    sets = [(("01", "23456789")[ch > "1"] if n in starts else DIGITS) for n, ch in enumerate(number)]
    new = permute_among(move, number, sets, "phone" + code)
    return _refill(found, digits[:len(digits) - len(number)] + new)


def _social(move: Move, found: str) -> str | None:
    """Area 001 to 899 but 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = map(int, found.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(move(place, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _mail(move: Move, found: str) -> str:
    name, host = found.rsplit("@", 1)
    return permute_characters(move, name, "mail") + "@" + host


# Form and check of each kind that starts with a digit, plus sign or bracket, in
# the order in which they are tried.
KINDS: dict[str, tuple[str, Callable[[Move, str], str | None]]] = {
    "ip": (r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", _address),
    "date": (r"\d{4}-\d\d-\d\d(?!-?\d)|\d{1,2}(?P<mark>[./])\d{1,2}(?P=mark)\d{4}(?!\d)", _date),
    "ssn": (r"\d{3}-\d\d-\d{4}(?!-?\d)", _social),
    "card": (r"\d{13,19}(?!\d)|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?!\d)"
             r"|\d{4}(?P<space>[ -])\d{6}(?P=space)\d{5}(?!\d)", _card),
    "phone": (r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+1\d{10}(?!\d)"
              r"|\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\d)", _phone),
}
_NUMBER = re.compile("|".join(f"(?P<{kind}>{form})" for kind, (form, _) in KINDS.items()), re.ASCII)
_NUMBER_START = re.compile(r"(?<![0-9A-Za-z])[0-9]|[+(][0-9]", re.ASCII)
_IBAN = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![0-9A-Za-z])", re.ASCII)
_MAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]{1,63}\.)+[A-Za-z]{2,63}(?!\w)", re.ASCII)


def replacements(text: str, move: Move) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and pseudonym of all personal data in ``text``, in order and
    without overlaps."""
    found = [(m.start(), m.end(), "mail", _mail(move, m[0])) for m in _MAIL.finditer(text)] if "@" in text else []
    for m in _IBAN.finditer(text):
        if (new := _iban(move, m[0])) is not None:
            found.append((m.start(), m.end(), "iban", new))
    taken, at = sorted(found), 0
    while start := _NUMBER_START.search(text, at):
        at = start.end()
        if m := _NUMBER.match(text, start.start()):
            at = m.end()
            new = KINDS[kind][1](move, m[0]) if (kind := m.lastgroup) in KINDS else None
            if new is not None and not any(s < m.end() and m.start() < e for s, e, _, _ in taken):
                found.append((m.start(), m.end(), kind, new))
    return sorted(found)


def pseudonymise(text: str | None, move: Move) -> tuple[str | None, int]:
    """``text`` with its personal data replaced, and how many values were."""
    if text is None:
        return None, 0
    out, at = [], 0
    found = replacements(text, move)
    for start, end, _, new in found:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), len(found)


def pseudonyms(text: Column, key: str) -> Column:
    """Struct of the ``text`` with pseudonyms and the number ``n_replaced``; null
    stays null."""
    def replace(texts: pa.Array) -> pa.Array:
        move = Feistel(key.encode()).permute
        done = [pseudonymise(t.as_py(), move) for t in texts]
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                                          ["text", "n_replaced"])

    return F.arrow_udf(replace, "struct<text:string,n_replaced:bigint>")(text)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and the count ``n_replaced`` (an existing
    column of that name is replaced)."""
    return (docs.withColumn("_pseudonyms", pseudonyms(F.col(text), key))
            .withColumns({text: F.col("_pseudonyms.text"), "n_replaced": F.col("_pseudonyms.n_replaced")}).drop("_pseudonyms"))


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's id and text with pseudonyms for personal data, under the key
    in ``eventide.pseudonyms.key``.  Without one, a random key is used for this run alone:
    its pseudonyms are linked with each other, but not with those of other runs."""
    ship_package(spark)
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        warnings.warn(f"{KEY_CONF} is not set: pseudonyms get a random key and can't be restored", stacklevel=2)
        key = secrets.token_hex(32)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key)
