"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a rolling hash.  A window slides over the hashes, and
the smallest in each window is picked, the rightmost of equal ones.  The picks, with their
places, are the fingerprint: a fraction of the text, yet two texts that share ``MATCH``
characters in a row share at least one pick, and its places say where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.text import mix, run_hashes

GRAM = 20
MATCH = 80

_LOW = np.uint64(0xFFFFFFFF)


def smallest_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours (of all, if there are fewer)."""
    size, width, low = min(size, len(values)), 1, values
    while 2 * width <= size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:len(low) - (size - width)], low[size - width:])


def winnow(text: str, gram: int = GRAM, match: int = MATCH) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each pick, in text order.  A text shorter than ``gram`` has one
    pick, an empty one none."""
    letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if not len(letters):
        return letters, letters
    gram = min(gram, len(letters))
    starts = np.arange(len(letters) - gram + 1)
    hashes = run_hashes(mix(letters + np.uint64(1)), starts, starts + gram) >> np.uint64(32)
    # The place counts down in the low half, so that the rightmost of equal hashes is smallest.
    low = smallest_in_windows(hashes << np.uint64(32) | (_LOW - starts.astype(np.uint64)), match - gram + 1)
    picks = low[np.flatnonzero(np.diff(low, prepend=~low[0]))]
    return picks >> np.uint64(32), _LOW - (picks & _LOW)


PRINT = "array<struct<hash:bigint,position:bigint>>"


def fingerprints(texts: pa.Array, gram: int = GRAM, match: int = MATCH) -> pa.Array:
    """The fingerprint of each text, for code that already runs on Arrow batches."""
    found = [winnow(t.as_py() or "", gram, match) for t in texts]
    offsets = np.cumsum([0, *(len(h) for h, _ in found)])
    values = [pa.array(np.concatenate([np.zeros(0, np.uint64), *side]).astype(np.int64)) for side in zip(*found, strict=True)]
    values = values or [pa.array([], pa.int64())] * 2
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, names=["hash", "position"]))


def fingerprint(text: Column, gram: int = GRAM, match: int = MATCH) -> Column:
    """The fingerprint of each text as an array of ``hash`` (32 bits) and ``position`` (of
    its first character, from 0).  It covers the whole text, as it is written.  Null and
    empty texts have an empty one; equal texts have equal ones.  Texts that share
    ``match`` characters in a row have a hash in common."""

    @F.arrow_udf(PRINT)
    def pick(texts: pa.Array) -> pa.Array:
        return fingerprints(texts, gram, match)

    return pick(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes that two fingerprints have in common, of all hashes in either; 1 for
    two empty ones."""
    one, other = one["hash"], other["hash"]
    every = F.size(F.array_union(one, other))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / every)


def write_out(prints: Column) -> Column:
    """A fingerprint as text: ``hash@position`` for each pick, in hexadecimal and decimal
    digits."""
    return F.array_join(F.transform(prints, lambda p: F.concat(F.lpad(F.lower(F.hex(p["hash"])), 8, "0"), F.lit("@"), p["position"].cast("string"))), " ")
