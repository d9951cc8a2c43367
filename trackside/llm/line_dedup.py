"""Reversible line deduplication: lines found in several documents stay only in the last one.

The index has two parts. ``references`` lists exactly which document holds which
line, and the counts follow from it, so documents can be added and taken out.
``filters`` holds a cuckoo filter per shard over the lines repeated often enough to go;
most lines are cleared by it and never reach the join with the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm import cuckoo
from trackside.llm.text import ascii_lower, row_hash

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A line seen everywhere is tested in this many tasks; each gets its shard's filter.
SALTS = 32
KEY = ["hi", "lo"]


@dataclass
class LineIndex:
    """``references``: hi, lo, doc_id. ``counts``: hi, lo, n_docs, last_doc. ``filters``: shard, marks."""
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    shards: int


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, _row, line, hi, lo`` for lines long enough; the key is a 128-bit hash of the trimmed, lower-cased line."""
    key = ascii_lower(F.btrim("_line", F.lit(WHITE_SPACE)))
    return (docs.select("doc_id", row_hash("text").alias("_row"), F.posexplode_outer(_lines(F.col("text"))).alias("line", "_line"))
            .where(F.char_length("_line") >= min_chars)
            .select("doc_id", "_row", "line", key.alias("_key")).where(F.char_length("_key") >= min_chars)
            .select("doc_id", "_row", "line", F.xxhash64("_key").alias("hi"), F.xxhash64(F.lit(1), "_key").alias("lo")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _shard(shards: int) -> Column:
    return F.pmod("hi", F.lit(shards)).cast("int")


def _build_filters(counts: DataFrame, min_docs: int, shards: int) -> DataFrame:
    def build(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.unique(table.column("lo").to_numpy().view(np.uint64))
        size = hashes.size
        while not cuckoo.insert(marks := cuckoo.empty(size), hashes):
            size *= 2
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "marks": [marks.tobytes()]})

    repeated = counts.where(F.col("n_docs") >= min_docs).select(_shard(shards).alias("shard"), "lo")
    return repeated.groupBy("shard").applyInArrow(build, "shard int, marks binary")


def index_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, shards: int = 256) -> LineIndex:
    """Index every line of ``docs`` with at least ``min_chars`` characters."""
    return _index(_line_keys(docs, min_chars), min_chars, min_docs, shards)


def _index(lines: DataFrame, min_chars: int, min_docs: int, shards: int = 256) -> LineIndex:
    references = lines.select(*KEY, "doc_id").distinct().checkpoint()
    counts = _count(references).where(F.col("n_docs") >= 1).checkpoint()
    return LineIndex(references, counts, _build_filters(counts, min_docs, shards).checkpoint(), min_chars, min_docs, shards)


def _changed(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index after a change: only the touched lines are counted again, only their shards' filters change."""
    fresh = _count(references.join(touched, KEY, "left_semi")).checkpoint()
    counts = index.counts.join(touched, KEY, "left_anti").unionByName(fresh).checkpoint()
    was = index.counts.where(F.col("n_docs") >= index.min_docs).join(touched, KEY, "left_semi").select(*KEY)
    now = fresh.where(F.col("n_docs") >= index.min_docs).select(*KEY)
    shard = _shard(index.shards).alias("shard")
    steps = (now.join(was, KEY, "left_anti").select(shard, "lo", F.lit(True).alias("add")).unionByName(
        was.join(now, KEY, "left_anti").select(shard, "lo", F.lit(False).alias("add"))))

    def update(key: tuple, old: pa.Table, new: pa.Table) -> pa.Table:
        hashes, add = new.column("lo").to_numpy().view(np.uint64), new.column("add").to_numpy(zero_copy_only=False)
        known = old.column("marks")[0].as_py() if old.num_rows else cuckoo.empty(hashes.size).tobytes()
        full = known is None
        if not full:
            marks = np.frombuffer(known, np.uint16).reshape(-1, cuckoo.SLOTS).copy()
            cuckoo.delete(marks, hashes[~add])
            full = not cuckoo.insert(marks, np.unique(hashes[add]))
        # A filter that is full stays null, which sends all lines of its shard to the exact counts.
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "marks": pa.array([None if full else marks.tobytes()], pa.binary())})

    filters = index.filters.groupBy("shard").cogroup(steps.groupBy("shard")).applyInArrow(update, "shard int, marks binary")
    return LineIndex(references, counts, filters.checkpoint(), index.min_chars, index.min_docs, index.shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents; adding a document again changes nothing."""
    new = _line_keys(docs, index.min_chars).select(*KEY, "doc_id").distinct()
    new = new.join(index.references, [*KEY, "doc_id"], "left_anti").checkpoint()
    return _changed(index, index.references.unionByName(new).checkpoint(), new.select(*KEY).distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` had never been added."""
    gone = index.references.join(doc_ids.select("doc_id"), "doc_id", "left_semi").select(*KEY).distinct().checkpoint()
    left = index.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select(*KEY, "doc_id").checkpoint()
    return _changed(index, left, gone)


def _possibly_repeated(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Lines that pass their shard's filter; every task reads its filters first and then streams the lines."""
    salt = F.pmod(F.xxhash64("doc_id", "line"), F.lit(SALTS)).cast("int")
    tests = lines.select(_shard(index.shards).alias("shard"), salt.alias("salt"), F.lit(None).cast("binary").alias("marks"),
                         "doc_id", "_row", "line", *KEY)
    ids = lines.schema["doc_id"].dataType.simpleString()
    filters = index.filters.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.coalesce("marks", F.lit(b"")).alias("marks"),
        F.lit(None).cast(ids).alias("doc_id"), F.lit(None).cast("long").alias("_row"), F.lit(None).cast("int").alias("line"),
        F.lit(None).cast("long").alias("hi"), F.lit(None).cast("long").alias("lo"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray | None] = {}
        for batch in batches:
            is_filter = batch.column("marks").is_valid().to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(is_filter):
                marks = np.frombuffer(batch.column("marks")[int(i)].as_py(), np.uint16)
                tables[batch.column("shard")[int(i)].as_py()] = marks.reshape(-1, cuckoo.SLOTS) if marks.size else None
            shard, hashes = batch.column("shard").to_numpy(), batch.column("lo").fill_null(0).to_numpy().view(np.uint64)
            passed = np.zeros(len(shard), bool)
            order = np.argsort(shard, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if group.size and (s := int(shard[group[0]])) in tables:
                    passed[group] = True if tables[s] is None else cuckoo.contains(tables[s], hashes[group])
            yield batch.filter(pa.array(passed & ~is_filter)).select(["doc_id", "_row", "line", "hi", "lo"])

    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = filters.unionByName(tests).repartition(n, "shard", "salt")
    return together.sortWithinPartitions(F.col("marks").isNull()).mapInArrow(
        test, f"doc_id {ids}, _row long, line int, hi long, lo long")


def _dropped_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id, _row, _gone``: the numbers (from 0) of the lines each document loses."""
    maybe = _possibly_repeated(lines, index)
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    return (maybe.join(repeated, KEY).where(F.col("doc_id") != F.col("last_doc"))
            .groupBy("doc_id", "_row").agg(F.collect_set("line").alias("_gone")))


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` shortened, plus ``n_lines`` (before) and ``n_dropped``.

    A line counts by its trimmed, lower-cased text. If at least ``min_docs`` documents hold it and it has
    ``min_chars`` characters, it goes from all but the largest ``doc_id`` among them, where every occurrence
    stays. Shorter and rarer lines are kept as they are. A null or empty text is one empty line
    and comes back as an empty text. Rows repeated under one id are one holder and lose the same lines.
    """
    keys = _line_keys(docs, index.min_chars if index else min_chars).checkpoint()
    gone = _dropped_lines(keys, index or _index(keys, min_chars, min_docs))
    same = F.col("doc.doc_id").eqNullSafe(F.col("gone.doc_id")) & (row_hash("doc.text") == F.col("gone._row"))
    both, out = docs.alias("doc").join(gone.alias("gone"), same, "left"), F.col("gone._gone")
    lines = _lines(F.col("doc.text"))
    kept = F.filter(lines, lambda _, i: ~F.array_contains(out, i))
    text = F.when(out.isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    result = {"n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce(F.size(out), F.lit(0)).cast("long"), "text": text}
    return both.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in result],
                       *[value.alias(name) for name, value in result.items()])
