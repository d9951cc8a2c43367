"""Ranking rows inside groups of any size without sending a group to one task.

A window ``partitionBy(group)`` puts a whole group in one task. When a group can
be arbitrarily large, :func:`rank_in_groups` instead range-partitions the rows
on ``(group, order)``, numbers rows inside every Spark partition, and adds the
count of the group's rows that sit in earlier partitions. The per-partition
counts form a table of (partitions x groups present) rows, which is what gets
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.session import free_name, stored


def rank_in_groups(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "rank",
                   partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number per group following ``order_cols`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order_cols)
                 .sortWithinPartitions(*[F.col(c) for c in group_cols], *order_cols)
                 .withColumn("_pid", F.spark_partition_id()))
    # Row number inside each (Spark partition, group) piece: bounded by one partition.
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    numbered = sorted_df.withColumn("_local", F.row_number().over(local))
    pieces = numbered.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = numbered.join(offsets, on=["_pid", *group_cols], how="left")
    return joined.withColumn(name, (F.col("_base") + F.col("_local")).cast("int")).drop("_pid", "_local", "_base")


def number_rows(df: DataFrame, order_cols: list, name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of ``order_cols``, without gaps; rows equal in these take any order.

    The rows are range-partitioned, sorted and written to the shared folder with their places inside
    their partitions, so that the numbers stay the same whatever is recomputed later. What is then
    added up and broadcast is one count per partition.
    """
    place, part = free_name(df, "_place"), free_name(df, "_part")
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(df.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols)
                    .withColumn(place, F.monotonically_increasing_id()), "numbered")
    # The high bits of Spark's increasing id are the partition, the low 33 bits the place in it.
    counts = placed.groupBy(F.shiftright(place, 33).alias(part)).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    joined = placed.alias("r").join(F.broadcast(starts.alias("s")), F.shiftright(F.col(f"r.{place}"), 33) == F.col(f"s.{part}"))
    number = F.col("s._start") + F.col(f"r.{place}").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.select(*[F.col(f"r.`{c}`") for c in df.columns if c != name], number.alias(name))
