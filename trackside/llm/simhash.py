"""SimHash near-duplicates: 64-bit fingerprints of word shingles, grouped by bit distance.

Fingerprints are compared through their segment popcounts: the number of set
bits in each 2-bit segment. The Manhattan distance of two popcount vectors
never exceeds the bit distance, so fingerprints within ``max_bits`` are within
distance 2 in at least one of ``max_bits // 3 + 1`` parts of the vector. Every
fingerprint is put on the grid cells at distance 0 or 1 from each part; two
vectors at distance 2 or less share such a cell. Cells are then checked on the
fingerprints themselves. Copies count once, and a cell yields a spanning forest of
its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.text import row_hash
from trackside.operators.network import connected_components
from trackside.session import free_name

LOW_BITS = np.uint64(0x5555555555555555)
# Shingles whose bits are counted at once, which bounds memory on very long texts.
CHUNK = 1 << 16
# Cells up to this many fingerprints are compared by shifted arrays, larger ones by search.
SMALL_CELL = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote over the XXH64 bits of all shingles; 0 without words."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(parts))
    n = len(parts) - width + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        to = min(n, at + CHUNK)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1:to + width - 1].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, row, fp`` for every row: its text's :func:`row_hash`, and ``fp`` as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "row", "fp"])

    narrow = docs.select("doc_id", row_hash("text").alias("row"), "text")
    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, row long, fp long")


def grid_cells(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(cell, fingerprint)`` rows for the cells at distance 0 or 1 from each part of each popcount vector."""
    counts = fps - ((fps >> np.uint64(1)) & LOW_BITS)
    parts = max_bits // 3 + 1
    edges = [32 * i // parts for i in range(parts + 1)]
    cells, owners = [], []
    for part, (a, b) in enumerate(zip(edges, edges[1:])):
        mask = np.uint64(((1 << 2 * (b - a)) - 1) << 2 * a)
        own = counts & mask
        tag = np.uint64(0x9E3779B97F4A7C15 * (part + 1) & 0xFFFFFFFFFFFFFFFF)
        cells.append(own ^ tag)
        owners.append(fps)
        for segment in range(a, b):
            shift = np.uint64(2 * segment)
            value = (own >> shift) & np.uint64(3)
            for step, ok in ((1, value < 2), (-1, value > 0)):
                moved = own[ok] + (np.uint64(1) << shift) if step > 0 else own[ok] - (np.uint64(1) << shift)
                cells.append(moved ^ tag)
                owners.append(fps[ok])
    return np.concatenate(cells), np.concatenate(owners)


def _search(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spanning forest of one large cell: each fingerprint found leaves the set still to be compared."""
    rest = members
    while rest.size:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            here = frontier.pop()
            near = np.bitwise_count(rest ^ here) <= max_bits
            if near.any():
                found = rest[near]
                yield np.full(found.size, here), found
                frontier.extend(found)
                rest = rest[~near]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with at most one link a node: every node and the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[:a.size], ends[a.size:]
    label = np.arange(nodes.size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(nodes.size)
    return nodes[label[moved]], nodes[moved]


def cell_links(cells: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a cell and differ in at most ``max_bits`` bits, as a forest."""
    order = np.lexsort((fps, cells))
    cells, fps = cells[order], fps[order]
    first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1]))) if cells.size else np.zeros(0, np.int64)
    length = np.diff(np.append(first, cells.size))
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for at, n in zip(first[length > SMALL_CELL], length[length > SMALL_CELL]):
        for a, b in _search(fps[at:at + n], max_bits):
            left.append(a)
            right.append(b)
    small = np.repeat(length <= SMALL_CELL, length)
    cells, fps = cells[small], fps[small]
    for shift in range(1, min(SMALL_CELL, cells.size)):
        same = np.flatnonzero(cells[shift:] == cells[:-shift])
        if not same.size:
            break
        same = same[np.bitwise_count(fps[same] ^ fps[same + shift]) <= max_bits]
        left.append(fps[same])
        right.append(fps[same + shift])
    return _forest(np.concatenate(left), np.concatenate(right))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (column ``fp``, no repeats) within ``max_bits`` bits."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, owners = grid_cells(batch.column(0).to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(owners.view(np.int64))],
                                             ["cell", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy().view(np.uint64)) for b in batches]
        if kept:
            a, b = cell_links(*(np.concatenate(x) for x in zip(*kept)), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    n = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = distinct.select("fp").mapInArrow(place, "cell long, fp long")
    return placed.repartition(n, "cell").mapInArrow(compare, "a long, b long")


def first_of_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``fp, first`` for every fingerprint of ``marked``: the first row of its group by ``doc_id`` (null last) and text hash."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    distinct = marked.groupBy("fp").agg(F.min(row).alias("_first")).checkpoint()
    links = fingerprint_links(distinct, max_bits).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("node", "fp")
    named = distinct.join(groups, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    smallest = named.groupBy("label").agg(F.min("_first").alias("first"))
    return named.join(smallest, "label").select("fp", "first")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fp, component_id`` for every row: the smallest ``doc_id`` reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits. Texts without
    words (null, empty, white space) have fingerprint 0 and link like any other. Repeated rows
    belong to one group; only ``doc_id`` and ``text`` are read.
    """
    marked = fingerprints(docs, shingle).checkpoint()
    return marked.join(first_of_groups(marked, max_bits), "fp").select(
        "doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every near-duplicate group, once; all columns kept.

    Rows are told apart by ``doc_id`` and text, so different texts without an id, or under the same one, all stay.
    """
    first = first_of_groups(fingerprints(docs, shingle).checkpoint(), max_bits)
    kept = first.select(F.col("first.doc_id").alias("_kept"), F.col("first.row").alias("_hash")).distinct()
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, row_hash("text"))
    same = keyed["doc_id"].eqNullSafe(kept["_kept"]) & (keyed[row] == kept["_hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", row]).drop(row)
