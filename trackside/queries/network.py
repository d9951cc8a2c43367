"""Graph jobs over the station network seen in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators import network
from trackside.queries import common
from trackside.session import shared_dir


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station code with the smallest code of its connected group."""
    shared_dir(spark)
    nodes, edges = network.station_graph(common.messages(spark, data_dir, positions=False))
    labels = network.connected_components(nodes.checkpoint(), edges.checkpoint())
    return labels.select(F.col("node").alias("stationShortCode"), F.col("label").alias("component"))


def hop_distance(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Fewest hops from an origin station (default: the busiest) to every reachable station."""
    shared_dir(spark)
    if origin is None:
        origin = network.busiest_station(common.events(spark, data_dir, columns=["stationShortCode"]))
    _, edges = network.station_graph(common.messages(spark, data_dir, positions=False))
    if origin is None:
        return spark.createDataFrame([], "stationShortCode string, hops int")
    dist = network.hop_distances(edges.checkpoint(), origin)
    return dist.select(F.col("node").alias("stationShortCode"), F.col("hops").cast("int"))


def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between neighbouring stations whose loss would split the network, and how many stations that cuts off."""
    shared_dir(spark)
    nodes, edges = network.station_graph(common.messages(spark, data_dir, positions=False))
    links = network.critical_links(nodes.checkpoint(), edges.checkpoint())
    return links.select(F.col("a").alias("station_a"), F.col("b").alias("station_b"), "cut_off")
