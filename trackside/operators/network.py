"""The station network seen in the feed: connected groups, hop distances and critical links.

Edges come from consecutive timetable rows of one message (both codes known
and different), built with array functions inside each row, so no shuffle is
needed until the edges are deduplicated. The graph algorithms are iterative
joins over DataFrames; every round's result is checkpointed to the session's
checkpoint folder, which cuts the lineage and lets a lost executor recompute
only the last round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackside.feeds import FeedSpec, TRAINS
from trackside.functions.json import field, with_document


def _codes(messages: DataFrame, spec: FeedSpec = TRAINS) -> DataFrame:
    schema = T.StructType([T.StructField(spec.array_field, T.ArrayType(
        T.StructType([T.StructField("stationShortCode", T.StringType())])))])
    parsed = with_document(messages, F.col(spec.text_column), schema, "_doc")
    return parsed.select(F.transform(field("_doc", spec.array_field), lambda r: r["stationShortCode"]).alias("codes"))


def station_graph(messages: DataFrame, spec: FeedSpec = TRAINS) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and undirected edges ``(a, b)`` with ``a < b``."""
    codes = _codes(messages, spec)
    nodes = codes.select(F.explode("codes").alias("node")).where(F.col("node").isNotNull()).distinct()
    n = F.size("codes")
    pairs = F.when(n > 1, F.zip_with(F.slice("codes", 1, n - 1), F.slice("codes", 2, n - 1),
                                     lambda a, b: F.struct(a.alias("x"), b.alias("y"))))
    edges = (codes.select(F.explode(pairs).alias("_p"))
             .where(F.col("_p.x").isNotNull() & F.col("_p.y").isNotNull() & (F.col("_p.x") != F.col("_p.y")))
             .select(F.least("_p.x", "_p.y").alias("a"), F.greatest("_p.x", "_p.y").alias("b"))
             .distinct())
    return nodes, edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round takes the smallest label among a node and its neighbours, then
    jumps every label to its own label's label (pointer jumping), which halves
    the remaining distance; rounds stop when no label changes.
    """
    links = _both_ways(edges).checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        nbr = links.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("_nl"))
        step = labels.join(nbr.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("_nl", "label")).alias("label"))
        hop = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
            .alias("label"))
        nxt = hop.checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels


def hop_distances(edges: DataFrame, origin: str) -> DataFrame:
    """Fewest hops from ``origin`` to every reachable node (breadth-first, one join per hop)."""
    spark = edges.sparkSession
    links = _both_ways(edges).checkpoint()
    visited = spark.createDataFrame([(origin, 0)], "node string, hops int").checkpoint()
    frontier = visited
    for hop in count(1):
        nxt = (frontier.join(links, frontier["node"] == links["src"]).select(F.col("dst").alias("node"))
               .distinct().join(visited, "node", "left_anti")
               .withColumn("hops", F.lit(hop))).checkpoint()
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt
    return visited


def _paths_from_roots(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, path``: the nodes on a shortest way from the component's first node (its label) to each node."""
    links = _both_ways(edges).checkpoint()
    reached = labels.where("node = label").select("node", F.array("node").alias("path")).checkpoint()
    frontier = reached
    while True:
        steps = frontier.join(links, frontier["node"] == links["src"]).groupBy(F.col("dst").alias("node")).agg(F.min("path").alias("path"))
        frontier = steps.join(reached, "node", "left_anti").select("node", F.concat("path", F.array("node")).alias("path")).checkpoint()
        if frontier.isEmpty():
            return reached
        reached = reached.unionByName(frontier).checkpoint()


def critical_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose loss splits their component: ``a, b, cut_off`` (nodes in the smaller part).

    The shortest ways from one node of each component form a tree. Every other edge closes a circle with the
    two ways to its ends, beyond where they part; an edge of the tree on no such circle is critical.
    """
    paths = _paths_from_roots(connected_components(nodes, edges), edges)
    parent = F.element_at("path", -2)
    tree = paths.where(F.size("path") > 1).select("node", F.least("node", parent).alias("a"), F.greatest("node", parent).alias("b"))
    others = edges.join(tree, ["a", "b"], "left_anti").alias("e")
    ends = others.join(paths.alias("p"), F.col("e.a") == F.col("p.node")).join(paths.alias("q"), F.col("e.b") == F.col("q.node"))
    on_circle = ends.select(F.explode(F.concat(F.array_except("p.path", "q.path"), F.array_except("q.path", "p.path"))).alias("node")).distinct()
    below = paths.select(F.explode("path").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("below"))
    whole = below.withColumnsRenamed({"node": "root", "below": "whole"})
    roots = paths.select("node", F.col("path")[0].alias("root"))
    return tree.join(on_circle, "node", "left_anti").join(below, "node").join(roots, "node").join(whole, "root").select(
        "a", "b", F.least("below", F.col("whole") - F.col("below")).alias("cut_off"))


def busiest_station(events: DataFrame) -> str | None:
    """The station code in most stop events (ties: smallest code)."""
    top = (events.where(F.col("stationShortCode").isNotNull()).groupBy("stationShortCode").count()
           .orderBy(F.col("count").desc(), F.col("stationShortCode").asc()).first())
    return None if top is None else top[0]
