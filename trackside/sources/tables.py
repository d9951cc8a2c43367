"""Loading the feed's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackside.sources.topic import decode_envelope, read_topic


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def topic_dump(spark: SparkSession, data_dir: str, ranges: dict | None = None) -> DataFrame:
    """The ``train_messages`` topic dump, all seven envelope columns."""
    return read_topic(spark, table_path(data_dir, "train_messages"), ranges=ranges)


def messages(spark: SparkSession, data_dir: str, positions: bool = True) -> DataFrame:
    """Decoded messages of the topic dump: text, message time and, optionally, position."""
    return decode_envelope(topic_dump(spark, data_dir), keep_position=positions)
