"""Dealing rows to shards in a random order that can be computed instead of stored.

All rows are numbered in a fixed order. A Feistel network shuffles the numbers: it splits a
number into a row and a column of a grid just large enough, and in every round moves one of
them by a hash of the other, which is a permutation of the grid's cells. Cells beyond the last number are
walked through: the network is applied again until a number comes out. Shards are then dealt the
shuffled numbers in turn. So the same rows, seed and shard count always give the same shards, and
the place of any row number follows from the number alone.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.text import row_hash
from trackside.operators.ranking import number_rows

ROUNDS = 6


def _grid(n: int) -> tuple[int, int]:
    """Height and width of a grid with at least ``n`` cells and less than one row of cells more."""
    height = max(1, isqrt(max(n, 1) - 1) + 1)
    return height, max(1, -(-n // height))


def _feistel(cell: Column, height: int, width: int, seed: int) -> Column:
    """The cell that a cell of the grid is sent to."""
    start = F.struct(F.floor(cell / width).alias("a"), F.pmod(cell, F.lit(width)).alias("b"))

    def turn(at: Column, i: Column) -> Column:
        down = F.pmod(at["a"] + F.pmod(F.xxhash64(F.lit(seed), i, at["b"]), F.lit(height)), F.lit(height))
        along = F.pmod(at["b"] + F.pmod(F.xxhash64(F.lit(seed), i, at["a"]), F.lit(width)), F.lit(width))
        return F.struct(F.when(i % 2 == 0, down).otherwise(at["a"]).alias("a"), F.when(i % 2 == 1, along).otherwise(at["b"]).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda at: at["a"] * width + at["b"])


def _longest_walk(spark: SparkSession, n: int, height: int, width: int, seed: int) -> int:
    """How often the network must be applied at most until a number below ``n`` comes out.

    Only the cells beyond the last number prolong a walk, and there are fewer than the square root of ``n``. Each
    round, every walk that is still among them loses a cell; what no longer shrinks are circles
    that no number leads to.
    """
    steps, outside, left = 1, spark.range(n, height * width).select(F.col("id").alias("cell")), height * width - n
    while left:
        outside = outside.select(_feistel(F.col("cell"), height, width, seed).alias("cell")).where(F.col("cell") >= n)
        steps, before, left = steps + 1, left, outside.count()
        if left == before:
            break
    return steps


def shuffled_number(spark: SparkSession, number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` in a random order of ``n`` rows, both from 0."""
    height, width = _grid(n)
    number = number.cast("long")
    steps = F.sequence(F.lit(1), F.lit(_longest_walk(spark, n, height, width, seed)))
    first = _feistel(number, height, width, seed)
    return F.aggregate(steps, first, lambda at, _: F.when(at < n, at).otherwise(_feistel(at, height, width, seed)))


def deal_to_shards(rows: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", tie: str | None = "text") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    Rows are numbered by ``key``, then by the hash of ``tie``; rows equal in both may change places. Shards
    differ by one row at most, however many rows share a text or a source. Null keys come first and
    repeated rows get places of their own. Columns already called ``shard`` or ``slot`` give way. All of
    ``rows`` is written out once on the way, so leave out wide columns that are not needed.
    """
    order = [F.col(key), *([row_hash(tie)] if tie else [])]
    numbered = number_rows(rows.drop("shard", "slot"), order, "slot")
    n = numbered.count()
    place = shuffled_number(rows.sparkSession, F.col("slot"), n, seed)
    dealt = numbered.withColumn("slot", place)
    return dealt.withColumns({"shard": F.pmod("slot", F.lit(shards)).cast("int"), "slot": F.floor(F.col("slot") / shards)})


def write_shards(dealt: DataFrame, path: str) -> None:
    """One folder a shard, its rows sorted by slot in files of a bounded number of rows."""
    (dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
