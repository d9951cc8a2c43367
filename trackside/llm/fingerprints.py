"""Document fingerprints from closed syncmers: anchors that depend on nothing but their own characters.

A run of ``k`` characters is an anchor if the smallest hash among its inner runs of ``s``
characters is the first or the last one. An edit therefore moves only the anchors it touches, and
shared passages keep theirs in the same order. A fingerprint keeps the smallest anchor hash in each of its
slots and the anchor's place in the text. Two texts are alike by the share of slots with equal anchors
in matching order, so a text with its passages moved around is less like the original than a copy.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

K, S = 16, 6
SLOTS = 64
# Characters hashed at once, which bounds memory on very long texts.
CHUNK = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _runs(codes: np.ndarray, s: int) -> np.ndarray:
    """A hash of every run of ``s`` characters."""
    h = np.zeros(codes.size - s + 1, np.uint64)
    for i in range(s):
        h = h * np.uint64(0x100000001B3) + codes[i:codes.size - s + 1 + i]
    return _mix(h)


def anchors(text: str | None, k: int = K, s: int = S) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of the anchors, in chunks. A short text without any is one anchor as a whole, an empty one has none."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    anchored = codes.size == 0
    for at in range(0, codes.size - k + 1, CHUNK):
        inner = _runs(codes[at:at + CHUNK + k - 1].astype(np.uint64), s)
        width, low, span = k - s + 1, inner, 1
        while 2 * span <= width:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        if span < width:
            low = np.minimum(low[:low.size - (width - span)], low[width - span:])
        found = np.flatnonzero((inner[:low.size] == low) | (inner[width - 1:] == low))
        h = np.zeros(found.size, np.uint64)
        for i in [*range(0, k - s, s), k - s]:
            h = _mix(h + inner[found + i])
        anchored |= found.size > 0
        yield found + at, h
    if not anchored:
        codes = np.pad(codes, (0, max(0, k - codes.size)))
        yield np.zeros(1, np.int64), _runs(codes.astype(np.uint64), codes.size)


def fingerprint(text: str | None, k: int = K, s: int = S, slots: int = SLOTS) -> str:
    """Eight hexadecimal digits a slot: its smallest anchor and where in the text that stands; zeros where none fell into it."""
    none = np.iinfo(np.uint64).max
    low, place = np.full(slots, none, np.uint64), np.zeros(slots, np.int64)
    for at, h in anchors(text, k, s):
        slot, h = (h % np.uint64(slots)).astype(np.int64), h // np.uint64(slots)
        before = low.copy()
        np.minimum.at(low, slot, h)
        first = np.flatnonzero((h == low[slot]) & (h < before[slot]))[::-1]  # the first of equal anchors is set last
        place[slot[first]] = at[first]
    marks = np.where(low == none, 0, low % np.uint64(0xFFFF) + np.uint64(1))
    share = np.where(low == none, 0, place * 0xFFFF // max(1, len(text or "")))
    return np.stack([marks, share.astype(np.uint64)], 1).astype(">u2").tobytes().hex()


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint", k: int = K, s: int = S) -> DataFrame:
    """``docs`` with a fingerprint of column ``text`` in column ``into`` (replaced if present).

    Equal texts have equal fingerprints; null counts as empty. Repeated rows each get theirs.
    """
    docs = docs.drop(into) if into in docs.columns else docs
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(t.as_py(), k, s) for t in batch.column(text)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, into])

    return docs.mapInArrow(run, schema)


def _in_order(places: np.ndarray) -> int:
    """The most anchors that can be kept so that their places do not fall."""
    ends: list[int] = []
    for place in places.tolist():
        at = bisect_right(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def match(a: str | None, b: str | None) -> float:
    """Share of used slots with the same anchor, as far as these anchors come in the same order in both texts."""
    x, y = (np.frombuffer(bytes.fromhex(v or ""), ">u2").reshape(-1, 2).astype(np.int64) for v in (a, b))
    if not x.size or not y.size:
        return float(x.size == y.size)
    used = (x[:, 0] > 0) | (y[:, 0] > 0)
    if not used.any():
        return 1.0
    same = np.flatnonzero((x[:, 0] == y[:, 0]) & used)
    return _in_order(y[same[np.lexsort((y[same, 1], x[same, 1]))], 1]) / int(used.sum())


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1: passages count if they are shared in the same order.

    Two empty texts are alike; a null fingerprint is like another null only.
    """
    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([match(p, q) for p, q in zip(x, y)], dtype="float64")

    return share(a, b)
