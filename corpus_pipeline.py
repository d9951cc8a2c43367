"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix.

Each stage reads what the one before it kept and is written out as a table, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import decontaminate, line_dedup, mixing, simhash, toxicity
from trackside.llm.queries import CATEGORIES
from trackside.session import new_work_dir, shared_dir
from trackside.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that a classifier chain, trained on the labelled ones, calls toxic."""
    shared_dir(spark)
    chain = toxicity.learn_toxicity(docs, load(spark, sf_dir, "labels"), CATEGORIES)
    return toxicity.without_toxic(docs, chain, "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Long lines found in three or more documents stay in the last one only."""
    shared_dir(spark)
    shorter = line_dedup.drop_repeated_lines(docs, min_chars=20, min_docs=3)
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    shared_dir(spark)
    return simhash.one_of_each_group(docs, shingle=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that quote ten or more words of a benchmark item."""
    shared_dir(spark)
    return decontaminate.remove_contaminated(docs, load(spark, sf_dir, "benchmark"), ngram=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """In training order, with sources at their target weights."""
    shared_dir(spark)
    return mixing.in_training_order(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last stage's table."""
    docs, folder = load(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
