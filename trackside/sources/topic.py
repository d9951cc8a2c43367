"""Message topics: bounded scans, envelope decoding and appends.

A topic is read either from Kafka (``format="kafka"``, needs the Kafka connector
on the classpath) or, offline, from a folder of Parquet files in the Kafka
source's column layout (``key, value, topic, partition, offset, timestamp,
timestampType``). Both give the same DataFrame, so everything downstream is
independent of where the messages live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.feeds import ENVELOPE


def read_topic(spark: SparkSession, path: str, topic: str | None = None, ranges: dict | None = None,
               fmt: str = "parquet", options: dict | None = None, spread: bool = True) -> DataFrame:
    """Bounded scan of one topic, pinned to the data present when it is called.

    ``ranges`` maps a partition number to ``(start, end)`` offsets, start
    inclusive and end exclusive, either of them ``None`` for open. Partitions
    without a range are read whole. Offsets and partitions are plain column
    predicates, so on Parquet they reach the scan as pushed filters and row
    groups outside the range are skipped.

    Offline, the folder's files are listed once here, so later appends to the
    topic do not leak into actions that run afterwards: every table a run
    writes reflects the same input. For the same reason a Kafka scan needs fixed
    ``endingOffsets`` in ``options``. With ``spread``, a scan with fewer partitions
    than the cluster's default parallelism is spread over it before the
    CPU-heavy JSON parsing; a large scan is left as it is.
    """
    if fmt == "kafka":
        if (options or {}).get("endingOffsets", "latest") == "latest":
            raise ValueError("Set endingOffsets to fixed offsets: with 'latest' every action would read to another end")
        reader = spark.read.format("kafka").options(**options)
        reader = reader.option("subscribe", topic) if topic else reader
        df = reader.load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(path)
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    df = df.where(offset_range_filter(ranges))
    return spread_narrow(df) if spread else df


def spread_narrow(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the default parallelism when it has fewer partitions than that."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def offset_range_filter(ranges: dict | None, only_listed: bool = False) -> Column:
    """Predicate keeping rows whose offset lies in its partition's range.

    Partitions without a range are kept whole, or left out with ``only_listed``.
    """
    if not ranges:
        return F.lit(True)
    inside = None
    for part, (start, end) in ranges.items():
        cond = F.col("partition") == F.lit(int(part))
        if start is not None:
            cond = cond & (F.col("offset") >= F.lit(int(start)))
        if end is not None:
            cond = cond & (F.col("offset") < F.lit(int(end)))
        inside = cond if inside is None else inside | cond
    listed = F.col("partition").isin([int(p) for p in ranges])
    return inside if only_listed else inside | ~listed


def decode_text(col) -> Column:
    """UTF-8 text of a binary value; invalid byte sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_envelope(df: DataFrame, keep_position: bool = False) -> DataFrame:
    """Reduce topic records to ``jsonValue`` (text) and ``kafkaMessageTimestamp``.

    With ``keep_position`` the partition and offset ride along (for tie-breaks
    and audit); the public landing layout is the first two columns.
    """
    cols = [decode_text("value").alias("jsonValue"), F.col("timestamp").alias("kafkaMessageTimestamp")]
    if keep_position:
        cols += [F.col("partition"), F.col("offset")]
    return df.select(*cols)


def write_topic(df: DataFrame, path: str, topic: str, fmt: str = "parquet", options: dict | None = None,
                batch: str | None = None) -> None:
    """Append messages (``key``, ``value``, ``timestamp``) to a topic.

    On Kafka the broker assigns partitions and offsets. Offline, the folder gets
    one new file per Spark task: each task's rows take the partition number of
    their task and consecutive offsets after that partition's current end. A repeated ``batch``, known by
    its name, replaces its own messages there; a topic is written either always or never with names.
    """
    if fmt == "kafka":
        (df.select("key", "value", "timestamp").write.format("kafka")
           .options(**(options or {})).option("topic", topic).save())
        return
    ends = _end_offsets(df.sparkSession, path)
    rows = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"),
                     F.col("timestamp").cast("timestamp"))
    # The low 33 bits of Spark's increasing id number the rows of one task.
    numbered = (rows
                .withColumn("partition", F.spark_partition_id())
                .withColumn("offset", _start(F.col("partition"), ends)
                            + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    (numbered.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp",
                     F.lit(0).alias("timestampType"))
        .write.mode("overwrite" if batch else "append").format(fmt).save(f"{path}/batch={batch}" if batch else path))


def _start(partition: Column, ends: dict[int, int]) -> Column:
    if not ends:
        return F.lit(0).cast("bigint")
    known = F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])
    return F.coalesce(F.element_at(known, partition), F.lit(0)).cast("bigint")


def _end_offsets(spark: SparkSession, path: str) -> dict[int, int]:
    """First free offset of every partition in a topic folder (none for a new folder)."""
    try:
        rows = spark.read.schema(ENVELOPE).parquet(path).groupBy("partition").agg(F.max("offset").alias("last")).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return {}
        raise
    return {r["partition"]: r["last"] + 1 for r in rows if r["partition"] is not None and r["last"] is not None}
