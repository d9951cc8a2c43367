"""Delay levels of stations over time: when they shifted, and percentiles for any range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.operators.runs import passed
from trackside.operators.standardize import KEY

STATION = "stationShortCode"
DELAY = "differenceInMinutes"
# Largest number of values a level of a sketch keeps: ranks are then off by about a quarter of a percent.
SKETCH_SIZE = 2000


def delay_change_points(rows: DataFrame, least_rows: int = 30, block_seconds: int = 86_400) -> DataFrame:
    """The moment that best splits each station's delays into two levels, by cumulative sums.

    In the order of actual times, the split is where the running sum strays furthest from an even share of the
    total. Running sums are taken inside blocks of time and continued over the blocks' totals, so a busy
    station is never one task. Stations with fewer rows or with one delay throughout have no shift.
    """
    x = passed(rows).where(F.col(STATION).isNotNull()).select(
        STATION, KEY, "actualTime", F.col(DELAY).alias("x"), F.floor(F.unix_seconds("actualTime") / block_seconds).alias("block"))
    totals = x.groupBy(STATION, "block").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum"), F.sum(F.col("x") * F.col("x")).alias("squares"))
    whole = Window.partitionBy(STATION)
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = totals.select(
        STATION, "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_before"),
        F.sum("n").over(whole).alias("rows"), F.sum("sum").over(whole).alias("total"), F.sum("squares").over(whole).alias("squares"))
    blocks = blocks.where((F.col("rows") >= least_rows) & (F.col("rows") * F.col("squares") != F.col("total") * F.col("total")))
    inside = Window.partitionBy(STATION, "block").orderBy("actualTime", KEY)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    # k rows with the sum p lie before each row.
    placed = x.withColumns({"_k": F.row_number().over(inside) - 1, "_p": F.coalesce(F.sum("x").over(earlier), F.lit(0))}).join(blocks, [STATION, "block"])
    k, p = F.col("_k") + F.col("n_before"), F.col("_p") + F.col("sum_before")
    strays = F.abs(F.col("rows") * p - k * F.col("total"))
    best = placed.where(k > 0).groupBy(STATION, "rows", "total", "squares").agg(
        F.max(F.struct(strays.alias("d"), (-k).alias("minus_k"), p.alias("p"), "actualTime")).alias("b"))
    n, k = F.col("rows"), -F.col("b.minus_k")
    spread = F.sqrt((n * F.col("squares") - F.col("total") * F.col("total")).cast("double"))
    return best.select(STATION, "rows", F.col("b.actualTime").alias("changed_at"), (F.col("b.p") / k).alias("mean_before"),
                       ((F.col("total") - F.col("b.p")) / (n - k)).alias("mean_after"), (F.col("b.d") / (spread * F.sqrt(n))).alias("strength"))


def daily_sketches(rows: DataFrame) -> DataFrame:
    """One mergeable quantile sketch of the delays per station and departure date: the table to store."""
    known = passed(rows).where(F.col(STATION).isNotNull() & F.col("departureDate").isNotNull())
    return known.groupBy(STATION, "departureDate").agg(F.kll_sketch_agg_bigint(DELAY, SKETCH_SIZE).alias("sketch"))


def _percentiles(sketch: str) -> list[Column]:
    at = [F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return [F.kll_sketch_get_n_bigint(sketch).alias("rows"), *at]


def range_percentiles(sketches: DataFrame, first: Column, last: Column) -> DataFrame:
    """Rows and delay percentiles per station over the departure dates ``first`` to ``last``."""
    merged = sketches.where(F.col("departureDate").between(first, last)).groupBy(STATION).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(STATION, *_percentiles("sketch"))


def trailing_percentiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """The same for the ``days`` ending with every departure date that a station has."""
    ends = F.explode(F.sequence("departureDate", F.date_add("departureDate", days - 1)))
    spread = sketches.select(STATION, "departureDate", "sketch", ends.alias("end"))
    merged = spread.groupBy(STATION, "end").agg(
        F.kll_merge_agg_bigint("sketch").alias("sketch"), F.max(F.col("departureDate") == F.col("end")).alias("_has_rows"))
    return merged.where("_has_rows").select(STATION, F.col("end").alias("departureDate"), *_percentiles("sketch"))
