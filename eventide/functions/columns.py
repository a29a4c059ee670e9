"""Column expressions used across the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 at either end of a field are removed, the way a
# Java String.trim() does (Spark's trim only removes spaces).
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A decimal 64-bit integer with an optional sign and nothing else.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

MS_PER_DAY = 86_400_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts_ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts_ms``.

    ``pmod`` keeps the alignment right for times before the epoch, so a row at
    -1 ms falls in [-size, 0).
    """
    t = col_(ts_ms)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def sliding_window_starts(ts_ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts_ms``.

    A row belongs to ``size_ms / slide_ms`` windows (rounded up); the newest
    starts at the slide-aligned time at or before the row.  When the slide
    divides the size every generated start holds the row, so the array is
    built without a lambda filter and stays inside generated code.
    """
    last = window_start(ts_ms, slide_ms)
    if size_ms % slide_ms == 0:
        return F.array(*[last - F.lit(i * slide_ms) for i in range(size_ms // slide_ms)])
    n = size_ms // slide_ms + 1
    starts = [last - F.lit(i * slide_ms) for i in range(n)]
    t = col_(ts_ms)
    return F.filter(F.array(*starts), lambda s: t < s + F.lit(size_ms))


def utc_day(ts_ms: str | Column) -> Column:
    """Calendar day (UTC) of an epoch-millisecond time, independent of the
    session time zone."""
    t = col_(ts_ms)
    return F.date_from_unix_date((t - F.pmod(t, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY))


def strip_controls(c: str | Column) -> Column:
    """Remove U+0000..U+0020 from both ends of a string."""
    return F.regexp_replace(col_(c), _EDGE_CONTROLS, "")


def split_drop_trailing(c: str | Column, delimiter: str) -> Column:
    """Split at every ``delimiter`` and drop empty tokens at the end only.

    This is the Java ``String.split`` rule: ``"a,,b,"`` gives ``a, "", b``;
    a string made only of delimiters gives no tokens; the empty string gives
    one empty token; null stays null.  ``delimiter`` is a single literal
    character.
    """
    s = col_(c)
    esc = "\\" + delimiter if delimiter in r".^$|?*+()[]{}\\" else delimiter
    # \z, not $: in Java patterns $ also matches before a final line break.
    body = F.regexp_replace(s, f"(?:{esc})+\\z", "")
    return (F.when(s.isNull(), F.lit(None))
            .when(s == F.lit(""), F.array(F.lit("")))
            .when(body == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(body, esc, -1)))


def lower_each(c: str | Column) -> Column:
    """Lower case, each character mapped by itself: the two that Java maps by
    context or to two characters are spelled out."""
    return F.lower(F.translate(col_(c), "İΣ", "iσ"))


def decode_form_value(c: str | Column) -> Column:
    """Text of a value from a url query: ``+`` is a space and ``%`` with two hex
    digits one byte of UTF-8.  Null if an escape is malformed or the bytes are not
    UTF-8."""
    s = col_(c)

    def digits(part: Column, i: Column) -> Column:
        # Every part but the first begins with the two digits of an escape.
        return F.when(i == 0, F.hex(part)).otherwise(F.concat(F.left(part, F.lit(2)), F.hex(F.substring(part, 3, 2**31 - 1))))

    whole = F.array_join(F.transform(F.split(F.translate(s, "+", " "), "%"), digits), "")
    return F.when(~s.rlike("%(?![0-9A-Fa-f]{2})"), F.try_validate_utf8(F.unhex(whole).cast("string")))


def strict_long(c: str | Column) -> Column:
    """Parse a signed decimal integer that must fit 64 bits; null otherwise.

    Unlike a plain cast, ``"1.0"``, ``"1e3"`` and ``" 1"`` are rejected.
    """
    s = col_(c)
    return F.when(s.rlike(_SIGNED_DIGITS), s.try_cast("long"))
