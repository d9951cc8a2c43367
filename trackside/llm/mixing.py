"""Mixing sources to target weights with Pfair windows.

Each source's documents are laid end to end and cut into blocks of equal size.
A source with weight q out of Q owns q of every Q slots; its i-th block may run
from slot floor((i-1)Q/q) and must have run by slot ceil(iQ/q). Taking the
released block with the earliest deadline in every slot meets all deadlines, so
at any point each source is less than one block away from its share.

Shares are whole numbers, hence the order repeats after Q slots: only one such
cycle is planned, and Spark applies it to every block. When a source runs out,
the others go on with their weights relative to each other.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each source's documents are summed in this many parts, so that no source is one task.
PARTS = 1024


def deadline_order(quotas: dict[int, int]) -> dict[int, list[int]]:
    """Slots (from 0) of one cycle for every source: earliest deadline first among released blocks."""
    cycle = sum(quotas.values())
    releases = sorted(((i * cycle) // q, -((-(i + 1) * cycle) // q), s) for s, q in quotas.items() for i in range(q))
    ready: list[tuple[int, int]] = []
    slots: dict[int, list[int]] = {s: [] for s in quotas}
    at = 0
    for slot in range(cycle):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


def whole_quotas(weights: list[float], cycle: int) -> list[int]:
    """Weights as whole slots of a cycle, at least one each (largest remainders)."""
    total = sum(weights)
    exact = [w / total * cycle for w in weights]
    quotas = [max(1, int(x)) for x in exact]
    for i in sorted(range(len(weights)), key=lambda i: int(exact[i]) - exact[i])[:max(0, cycle - sum(quotas))]:
        quotas[i] += 1
    return quotas


def plan(blocks: list[int], quotas: list[int]) -> list[tuple[int, int, int, int, int, list[int]]]:
    """``(source, first block, end block, first slot, cycle, slots)`` for every stretch of equal shares.

    Every remaining source has its full quota in each cycle, however few blocks it has left. A stretch
    ends, within a cycle if need be, at the slot where a source runs out; the others then start a new one.
    """
    done, slot, rows = [0] * len(blocks), 0, []
    while active := {s: blocks[s] - done[s] for s in range(len(blocks)) if blocks[s] > done[s]}:
        now = {s: quotas[s] for s in active}
        cycle, orders = sum(now.values()), deadline_order(now)
        length = 1 + min((left - 1) // now[s] * cycle + orders[s][(left - 1) % now[s]] for s, left in active.items())
        repeats, rest = divmod(length, cycle)
        for s, order in orders.items():
            taken = repeats * now[s] + bisect_left(order, rest)
            if taken:
                rows.append((s, done[s], done[s] + taken, slot, cycle, order if repeats else order[:taken]))
            done[s] += taken
        slot += length
    return rows


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, size: Column | None = None,
                block_size: int = 100_000, cycle: int = 1000, temperature: float = 0.7) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_start``: sort by both for the training order.

    ``weights`` maps sources to target weights (a source it lacks gets the smallest one);
    without it a source weighs its size to the power ``temperature``. ``size`` is what a document
    counts as, its characters plus one by default. A document belongs to the block in which it starts, so
    one longer than ``block_size`` uses up several blocks of its source. Every row is kept, once: null
    sources are a source of their own, and repeated rows get places of their own. The plan
    grows with the square of the number of sources, not with the documents.
    """
    spark = docs.sparkSession
    size = F.char_length(F.coalesce("text", F.lit(""))) + 1 if size is None else size
    # The documents travel in a column of their own, so that theirs never meet the helper columns.
    tie = F.xxhash64("text") if "text" in docs.columns else F.lit(0)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "source", "doc_id", tie.alias("_tie"),
                       size.cast("long").alias("_size"), F.xxhash64("doc_id").alias("_order"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("_part"))
    parts = rows.groupBy("source", "_part").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_source"), F.col("_part").alias("_p"), "_sum",
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")).checkpoint()
    totals = parts.groupBy("_source").agg(F.sum("_sum").alias("n")).orderBy("_source").collect()
    if weights is None:
        share = [float(r["n"]) ** temperature for r in totals]
    else:
        share = [weights.get(r["_source"], min(weights.values())) for r in totals]
    blocks = [-(-r["n"] // block_size) for r in totals]
    rows_planned = plan(blocks, whole_quotas(share, max(cycle, 4 * len(totals)))) if totals else []
    schedule = spark.createDataFrame(
        [(totals[s]["_source"], *rest) for s, *rest in rows_planned],
        "_s string, _first long, _end long, _slot long, _cycle long, _slots array<int>")
    here = Window.partitionBy("source", "_part").orderBy("_order", "doc_id", "_tie", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(F.broadcast(parts.drop("_sum")) if parts.count() <= 200_000 else parts.drop("_sum"),
                       F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_p")))
    placed = placed.withColumn("mix_start", F.col("_base") + F.coalesce(F.sum("_size").over(here), F.lit(0)))
    block = F.expr(f"mix_start div {int(block_size)}")
    nth = F.col("_block") - F.col("_first")
    joined = placed.withColumn("_block", block).join(
        F.broadcast(schedule), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_block") >= F.col("_first"))
        & (F.col("_block") < F.col("_end")))
    quota = F.size("_slots")
    slot = F.col("_slot") + F.floor(nth / quota) * F.col("_cycle") + F.get("_slots", (nth % quota).cast("int"))
    keep = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("mix_slot", "mix_start")]
    return joined.select(*keep, slot.alias("mix_slot"), "mix_start")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Rows laid out in training order: range-partitioned by slot, sorted inside each partition."""
    return mixed.repartitionByRange("mix_slot", "mix_start").sortWithinPartitions("mix_slot", "mix_start")
