"""Text helpers shared by the operators: row keys and array kernels over bytes.

A word is a maximal run of bytes outside ASCII white space (space, tab, line
breaks, vertical tab, form feed).  UTF-8 never uses those byte values inside a
longer character, so words can be found on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# The most bytes of text that array code handles at once (a longer document is
# handled whole, on its own).
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def content_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes over ``columns`` that together identify a row by its
    content: never null, and the same whenever lost partitions are computed
    again (unlike generated row numbers)."""
    return [F.xxhash64(F.lit(seed), *(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns))
            .alias(name) for seed, name in ((1, "_key1"), (2, "_key2"))]


KEY = ["_key1", "_key2"]


def count_words(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cuts(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes sum to ``limit`` at most; anything larger is
    a range of its own."""
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield start, end
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of binary values into slices of bounded size."""
    for start, end in cuts(byte_lengths(texts)):
        yield texts[start:end]


@dataclass
class Words:
    """Word positions of a block of texts laid end to end."""

    data: np.ndarray       # all bytes
    offsets: np.ndarray    # text t is data[offsets[t]:offsets[t + 1]]
    starts: np.ndarray     # first byte of each word
    ends: np.ndarray       # byte after each word
    first: np.ndarray      # text t has the words first[t]:first[t + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def find_words(texts: pa.Array | list[bytes]) -> Words:
    """Locate the words of every text in the block; null has none."""
    values = texts if isinstance(texts, list) else [v or b"" for v in texts.to_pylist()]
    data = np.frombuffer(b"".join(values), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values], dtype=np.int64)]).astype(np.int64)
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edges, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[edges], closes[lasts] = inside[edges], inside[lasts]
    starts = np.flatnonzero(opens)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


# Letters and digits of ASCII, lower-cased, and everything beyond ASCII.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a UTF-8 text without ASCII punctuation; null has
    none."""
    return (text or b"").translate(_FOLD).split()


# Rolling hashes: sum of value[i] * BASE**i modulo 2**64.  Dividing by
# BASE**start makes equal runs equal wherever they stand.
_RANDOM = np.random.default_rng(20240611)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; up to the usual length they are kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, min(2 * n, BLOCK_BYTES + 1)), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 2 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``values[starts[i]:ends[i]]``."""
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _powers(_INVERSE, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def byte_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes."""
    return run_hashes(_BYTE_VALUE[data], starts, ends)
