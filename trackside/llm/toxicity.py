"""Toxicity with a classifier chain: each category's linear model also sees the categories before it.

Later models are trained on out-of-fold probabilities of the earlier ones, the kind they meet when scoring. The
models are fitted on a bounded sample of labelled documents; every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.text import words

FOLDS = 3
STEPS = 300
PENALTY = 0.3
_FOLD_CASE = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256))


@dataclass
class ToxicityChain:
    """``vocabulary``: word to column. ``weights``: one vector a category, ending in earlier categories and a constant."""
    categories: list[str]
    vocabulary: dict[bytes, int]
    weights: list[np.ndarray]


def active_words(text: str | None, vocabulary: dict[bytes, int]) -> list[int]:
    """Columns of the vocabulary's words that stand in the text."""
    found = set((text or "").encode("utf-8", "surrogatepass").translate(_FOLD_CASE).split())
    return [vocabulary[w] for w in found & vocabulary.keys()]


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a ridge penalty by accelerated gradient steps; the last column is the constant."""
    n, rate = len(y), 4.0 / max(1.0, float((x ** 2).sum(axis=1).mean()))
    w = v = np.zeros(x.shape[1], np.float32)
    start = (y.sum() + 0.5) / (n + 1)
    w[-1] = v[-1] = np.log(start / (1 - start))
    ridge = np.full(x.shape[1], PENALTY / max(n, 1), np.float32)
    ridge[-1] = 0
    for step in range(STEPS if n else 0):
        slope = x.T @ (1 / (1 + np.exp(-(x @ v))) - y) / n + ridge * v
        new = v - rate * slope
        w, v = new, new + (new - w) * step / (step + 3)
    return w


def fit_chain(rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """One weight vector a category, in order; ``rows`` are 0/1 word columns."""
    x = np.hstack((rows, np.ones((len(rows), 1), np.float32)))
    fold, weights = np.arange(len(rows)) % FOLDS, []
    for y in labels.T:
        weights.append(_fit(x, y))
        unseen = np.zeros(len(rows), np.float32)
        for k in range(FOLDS):
            unseen[fold == k] = 1 / (1 + np.exp(-(x[fold == k] @ _fit(x[fold != k], y[fold != k]))))
        x = np.hstack((x[:, :-1], unseen[:, None], x[:, -1:]))
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = 20_000,
                   words_each: int = 250, min_docs: int = 3) -> ToxicityChain:
    """Fit the chain on at most ``max_labelled`` labelled documents, chosen by a hash of ``doc_id``.

    Each category brings in the ``words_each`` words whose presence depends on it most, among those in ``min_docs``
    documents of the sample. Rows with a null label in any category are left out. A category with one outcome gets its base rate.
    """
    known = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna().dropDuplicates(["doc_id"])
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").checkpoint()
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    n = totals["n"]
    by_word = (sample.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word"), *categories)
               .groupBy("word").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
               .where(F.col("n") >= min_docs))
    chosen: set[str] = set()
    for c in categories:
        if n and 0 < totals[c] < n:
            expected = F.col("n") * (totals[c] / n)
            chi = F.pow(F.col(c) - expected, 2) / (expected * (1 - totals[c] / n) * (1 - F.col("n") / (n + 1)))
            chosen |= {r["word"] for r in by_word.orderBy(chi.desc(), "word").limit(words_each).collect()}
    vocabulary = {w.encode(): i for i, w in enumerate(sorted(chosen))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            active = [active_words(t.as_py(), vocabulary) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(active, pa.list_(pa.int32())), *batch.columns[1:]],
                                             ["active", *categories])

    table = sample.orderBy("doc_id").select("text", *categories).mapInArrow(
        encode, "active array<int>, " + ", ".join(f"`{c}` int" for c in categories)).toPandas()
    rows = np.zeros((len(table), len(vocabulary)), np.float32)
    for i, active in enumerate(table["active"]):
        rows[i, np.asarray(active, np.int64)] = 1
    return ToxicityChain(categories, vocabulary, fit_chain(rows, table[categories].to_numpy(np.float32)))


def chain_probabilities(chain: ToxicityChain, text: str | None) -> list[float]:
    """The text's probability in every category, each fed to the next."""
    active, before = active_words(text, chain.vocabulary), []
    for w in chain.weights:
        z = w[active].sum() + np.dot(w[len(chain.vocabulary):-1], before) + w[-1]
        before.append(float(1 / (1 + np.exp(-z))))
    return before


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and ``p_<category>`` for every row; null and empty texts score on the constants alone."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([chain_probabilities(shared.value, t.as_py()) for t in batch.column(1)], float)
            found = found.reshape(batch.num_rows, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in found.T]], ["doc_id", *names])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, "
                             + ", ".join(f"`{x}` double" for x in names))


def without_toxic(docs: DataFrame, chain: ToxicityChain, category: str, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose probability in ``category`` reaches ``threshold``; all columns kept."""
    shared, at = docs.sparkSession.sparkContext.broadcast(chain), chain.categories.index(category)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [chain_probabilities(shared.value, t.as_py())[at] < threshold for t in batch.column("text")]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
