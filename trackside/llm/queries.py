"""The text operators applied to a data folder, with the settings used in production.

Every job takes ``(spark, data_dir)`` and reads the whole tables it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import decontaminate, html_text, language, licenses, line_dedup, mixing, resampling, sharding, simhash, \
    toxicity, whitening
from trackside.session import shared_dir
from trackside.sources.tables import load

# Order matters: a text's quality helps to judge its toxicity.
CATEGORIES = ["quality", "toxic"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints go there
    return load(spark, data_dir, name)


def _fold(fold: int):
    """Documents set aside for testing, by a hash of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == fold


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_matches(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a training order that keeps sources at their target weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"))
    return mixing.mix_sources(docs, size=F.col("n_chars") + 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity probabilities of every document."""
    docs = _table(spark, data_dir, "documents")
    chain = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels"), CATEGORIES)
    return toxicity.score_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(~_fold(0))))
    return found.select("doc_id", _fold(0).alias("held_out"), "lang_pred", "score", "entropy", "reliable")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark."""
    return decontaminate.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), ngram=10)


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines every document loses because later documents repeat them."""
    found = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"), min_chars=20, min_docs=3)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it, in a random order that can be computed; shards hold equally many documents."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.deal_to_shards(docs, shards=8, tie="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in the eight main directions of all vectors, each scaled to variance one."""
    rows = whitening.usable_vectors(_table(spark, data_dir, "embeddings"))
    fit = whitening.learn_whitening(rows, components=8)
    return whitening.whiten(rows, fit).withColumn("identity_error", F.lit(whitening.identity_error(rows, fit)))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    docs, target = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    weighed = resampling.weigh(docs, resampling.learn_gains(docs, target), seed=2024).drop("text")
    return resampling.draw_highest(weighed, percent=10, min_words=20).select("doc_id", "n_features", "weight", "score", "rank")
