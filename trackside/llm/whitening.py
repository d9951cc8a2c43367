"""Whitening embeddings: rotated to their principal directions, each scaled to variance one.

The covariance matrix is never formed, as squaring would lose the small directions. Each task centres its
rows and reduces them to a triangle by QR; triangles are stacked and reduced again until one is
left, whose singular values and vectors are those of all rows. Vectors are first put on a whole-number
grid, so that sums, means and distances from the mean are exact and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.bidiagonal import right_singular

GRID, OFFSET = 1024, 100_000
# Triangles reduced together in one task.
STACK = 32


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know: ``n`` fitted vectors, their sums, and per component direction, variance and share."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray


def on_grid(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers."""
    return np.floor(GRID * vectors.astype(float)).astype(np.int64) + OFFSET


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds neither null, NaN nor infinite entries, at the most common length.

    Vectors of different lengths cannot be compared; of equally common lengths the greater one stays.
    """
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    good = rows.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    sizes = good.groupBy(F.size(column).alias("d")).count().orderBy(F.col("count").desc(), F.col("d").desc()).first()
    return good.where(F.size(column) == (sizes["d"] if sizes else 0))


def _matrices(batches: Iterable[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _one_row(**values: np.ndarray | int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: [v.ravel().tolist() if isinstance(v, np.ndarray) else v] for k, v in values.items()})


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum per dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for m in _matrices(batches):
            n, total = n + len(m), total + on_grid(m).sum(0)
        if n:
            yield _one_row(n=n, s=total)
    parts = vectors.mapInArrow(add, "n long, s array<long>").select("n", F.posexplode("s").alias("dim", "s"))
    rows = parts.groupBy("dim").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("dim").collect()
    return (rows[0]["n"] if rows else 0), np.array([r["s"] for r in rows], np.int64)


def _triangle(blocks: Iterable[np.ndarray], d: int) -> np.ndarray:
    """The triangle R of the stacked blocks' QR factorisation, a block at a time."""
    r = np.zeros((d, d))
    for block in blocks:
        r = np.linalg.qr(np.vstack([r, block]), mode="r")
    return r


def _reduce(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle of all centred vectors."""
    d, mean = len(sums), sums / n

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _one_row(r=_triangle((on_grid(m) - mean for m in _matrices(batches)), d))

    def stacked(triangles: pa.Table) -> pa.Table:
        r = _triangle((m.reshape(-1, d) for m in _matrices(triangles.select(["r"]).to_batches())), d)
        return pa.table({"r": [r.ravel().tolist()], "at": triangles["at"].slice(0, 1)})

    left = vectors.rdd.getNumPartitions()
    triangles = vectors.mapInArrow(first, "r array<double>").withColumn("at", F.spark_partition_id())
    while left > STACK:
        left = -(-left // STACK)
        groups = triangles.withColumn("at", F.floor(F.col("at") / STACK).cast("int")).groupBy("at")
        triangles = groups.applyInArrow(stacked, "r array<double>, at int")
    return _triangle((np.array(row["r"]).reshape(d, d) for row in triangles.toLocalIterator()), d)


def learn_whitening(rows: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Fit on all of ``rows`` (see :func:`usable_vectors`); no components without rows."""
    vectors = rows.select(column)
    n, sums = _sums(vectors)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    triangle = _reduce(vectors, n, sums)
    values, directions = right_singular(triangle, min(components, len(sums)))
    total = float((triangle ** 2).sum())
    # Below rounding errors there is no variance left to scale.
    values = np.where(values > total * len(sums) * np.finfo(float).eps ** 2, values, 0.0)
    return Whitening(n, sums, directions, values / n, values / total if total else values)


def _whiten(matrix: np.ndarray, fit: Whitening) -> np.ndarray:
    """One row a vector, one column a component; NaN where a component has no variance."""
    scale = np.sqrt(np.where(fit.variances > 0, fit.variances, np.nan))
    return (on_grid(matrix) - fit.sums / fit.n) @ fit.directions / scale


def identity_error(rows: DataFrame, fit: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest entry of the difference.

    Components without variance do not count.
    """
    used = np.flatnonzero(fit.variances > 0)
    if not used.size:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for m in _matrices(batches):
            w = _whiten(m, fit)[:, used]
            total = total + w.T @ w
        if not np.isscalar(total):
            yield _one_row(p=total)
    parts = rows.select(column).mapInArrow(products, "p array<double>").select(F.posexplode("p").alias("at", "p"))
    entries = {r["at"]: r["p"] for r in parts.groupBy("at").agg(F.sum("p").alias("p")).collect()}
    covariance = np.array([entries[i] for i in range(used.size ** 2)]).reshape(used.size, -1) / fit.n
    return float(np.abs(covariance - np.eye(used.size)).max())


def whiten(rows: DataFrame, fit: Whitening, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, component, n, deviation, whitened, explained`` for every row and component (from 1).

    ``deviation`` is the sum over dimensions of (n x - sum)^2, exact, or null where it needs more than a long.
    ``whitened`` is null for components without variance. Repeated rows and null keys are kept as they are.
    """
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        for batch in batches:
            for m in _matrices([batch], 1):
                distance = fit.n * on_grid(m) - fit.sums
                fits = (distance.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
                exact = (np.where(fits[:, None], distance, 0) ** 2).sum(1)
                white = _whiten(m, fit).ravel()
                rows_, repeat = len(m), np.repeat(np.arange(len(m)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows_)),
                    pa.array(np.full(rows_ * k, fit.n)), pa.array(exact[repeat], mask=~fits[repeat]),
                    pa.array(white, mask=np.isnan(white)), pa.array(np.tile(fit.shares, rows_))],
                    [key, "component", "n", "deviation", "whitened", "explained"])
    return rows.select(key, column).mapInArrow(apply, schema)
