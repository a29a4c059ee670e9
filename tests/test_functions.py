"""Column functions against plain-Python versions of the same rules, on
generated inputs (many values per Spark job)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.functions.columns import (
    sliding_window_starts, split_drop_trailing, strict_long, strip_controls, utc_day, window_start,
)

TEXT = st.text(alphabet=st.sampled_from(list("ab ,\t\r\n\x00\x85\u2028é😀-+0123456789٣")), max_size=12)
SETTINGS = settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))


def java_split(s, sep):
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s):
    return s.strip("".join(chr(c) for c in range(0x21)))


def strict(s):
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_split_strip_and_parse_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(split_drop_trailing("s", ",").alias("c"), split_drop_trailing("s", " ").alias("w"),
                     strip_controls("s").alias("t"), strict_long(strip_controls("s")).alias("n")).collect()
    for v, r in zip(values, rows):
        assert r["c"] == java_split(v, ","), v
        assert r["w"] == java_split(v, " "), v
        assert r["t"] == (None if v is None else java_trim(v)), v
        assert r["n"] == (None if v is None else strict(java_trim(v))), v


def test_strict_long_bounds(spark):
    values = ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809",
              "+7", "1.0", "1e3", " 1", "", "-", "٣", "1\n"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(strict_long("s")).collect()]
    assert got == [2**63 - 1, None, -2**63, None, 7, None, None, None, None, None, None, None]


@SETTINGS
@given(st.lists(st.integers(min_value=-10**13, max_value=10**13), min_size=1, max_size=40),
       st.sampled_from([(5000, 5000), (10000, 5000), (3600000, 900000), (7000, 3000)]))
def test_windows_and_days_match_python(spark, times, sizes):
    size, slide = sizes
    df = spark.createDataFrame([(t,) for t in times], "t long")
    rows = df.select(window_start("t", size).alias("w"), sliding_window_starts("t", size, slide).alias("s"),
                     utc_day("t").alias("d")).collect()
    for t, r in zip(times, rows):
        assert r["w"] == t - t % size
        newest = (t // slide) * slide
        candidates = [newest - i * slide for i in range(size // slide + 2)]
        expected = sorted(s for s in candidates if s <= t < s + size)
        assert sorted(r["s"]) == expected
        assert r["d"] == (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)).date()
