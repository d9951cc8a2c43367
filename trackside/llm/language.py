"""Language identification with one character model per language.

The models are interpolated Kneser-Ney over runs of four letters. All languages share
sorted arrays of packed runs, with one column of log probabilities a language, so one
search serves them all. The language with the lowest entropy per letter wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.operators.joins import bounded_broadcast

ORDER = 4
DISCOUNT = 0.75
CHUNK = 1 << 18
SHARES = 64
SPACE = 32
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Per order: sorted runs with their log probabilities, and sorted contexts with their back-off weights."""
    languages: list[str]
    runs: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    contexts: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    floor: float = 0.0
    limits: dict[str, float] = field(default_factory=dict)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def packed_runs(text: str | None) -> Iterator[np.ndarray]:
    """Every letter or gap with the three before it, 16 bits each; nothing for a text without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    carry = np.full(ORDER - 1, SPACE, np.uint64)
    for at in range(0, codes.size, CHUNK):
        part = codes[at:at + CHUNK]
        part = np.where(_letters()[part], part & 0xFFFF, SPACE).astype(np.uint64)
        line = np.concatenate((carry, part))
        keep = np.ones(line.size, bool)
        keep[ORDER - 1:] = (line[ORDER - 1:] != SPACE) | (line[ORDER - 2:-1] != SPACE)
        line = line[keep]
        n = line.size - ORDER + 1
        if n > 0:
            run = np.zeros(n, np.uint64)
            for i in range(ORDER):
                run = run << np.uint64(16) | line[i:n + i]
            carry = line[-(ORDER - 1):]
            yield run


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(keys.size - 1, 0))
    return at, (keys[at] == wanted) if keys.size else np.zeros(wanted.size, bool)


def _low(runs: np.ndarray, order: int) -> np.ndarray:
    return runs & np.uint64((1 << 16 * order) - 1)


def log_probabilities(model: LanguageModel, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log probability of each run's last letter after the others, one column a language."""
    if order == 0:
        return np.full((runs.size, len(model.languages)), model.floor, np.float32)
    keys, table = model.runs[order]
    at, hit = _find(keys, runs)
    if hit.all() and runs.size:
        return table[at]
    out = np.empty((runs.size, len(model.languages)), np.float32)
    out[hit] = table[at[hit]]
    missed = runs[~hit]
    if missed.size:
        contexts, weights = model.contexts[order]
        where, known = _find(contexts, missed >> np.uint64(16))
        back_off = np.zeros((missed.size, len(model.languages)), np.float32)
        back_off[known] = weights[where[known]]
        out[~hit] = back_off + log_probabilities(model, _low(missed, order - 1), order - 1)
    return out


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Kneser-Ney models from each language's distinct runs and how often they occur."""
    model = LanguageModel(sorted(counts))
    if not counts:
        return model
    levels = {}
    for name, (runs, seen) in counts.items():
        order = np.argsort(runs)
        levels[name] = {ORDER: (runs[order], seen[order].astype(np.float64))}
        for n in range(ORDER - 1, 0, -1):  # shorter runs count once for every letter they follow
            keys, times = np.unique(_low(levels[name][n + 1][0], n), return_counts=True)
            levels[name][n] = keys, times.astype(np.float64)
    model.floor = -float(np.log(1 + max((levels[x][1][0].size for x in levels), default=1)))
    for n in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([levels[x][n][0] for x in model.languages]))
        heads = np.unique(keys >> np.uint64(16))
        weights = np.zeros((heads.size, len(model.languages)), np.float32)
        table = log_probabilities(model, _low(keys, n - 1), n - 1).astype(np.float64)
        head_of = np.searchsorted(heads, keys >> np.uint64(16))
        for i, name in enumerate(model.languages):
            own, times = levels[name][n]
            head = np.searchsorted(heads, own >> np.uint64(16))
            total = np.bincount(head, times, heads.size)
            kinds = np.bincount(head, minlength=heads.size)
            share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            weights[:, i] = np.log(share)
            direct = np.zeros(keys.size)
            direct[np.searchsorted(keys, own)] = (times - DISCOUNT) / total[head]
            table[:, i] = np.log(direct + share[head_of] * np.exp(table[:, i]))
        model.runs[n], model.contexts[n] = (keys, table.astype(np.float32)), (heads, weights)
    return model


def entropies(model: LanguageModel, text: str | None) -> tuple[np.ndarray, int]:
    """Nats per letter under each language, and the number of letters and gaps."""
    total, n = np.zeros(len(model.languages)), 0
    if not model.languages:
        return total, n
    for runs in packed_runs(text):
        if n or (runs != (SPACE << 48 | SPACE << 32 | SPACE << 16 | SPACE)).any():
            total -= log_probabilities(model, runs).sum(axis=0, dtype=np.float64)
            n += runs.size
    return total / max(n, 1), n


def learn_languages(docs: DataFrame, documents_each: int = 1000) -> LanguageModel:
    """Fit the models on whole texts of at most ``documents_each`` documents a language.

    The sample is fixed by a hash of ``doc_id``; rows without a language are left out, and without any labelled
    row nothing is learned. The entropy that
    one in 200 of these documents exceeds becomes the language's limit for a reliable answer.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("_hash"))
    picked = labelled
    for group in (["lang", F.pmod("_hash", F.lit(SHARES))], ["lang"]):  # a common language is thinned out in shares first
        by_hash = Window.partitionBy(*group).orderBy("_hash", "doc_id")
        picked = picked.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= documents_each).drop("_n")
    picked = bounded_broadcast(picked.select("doc_id", "lang").checkpoint())  # at most documents_each a language
    sample = docs.select("doc_id", "lang", "text").join(picked, ["doc_id", "lang"], "left_semi").select("lang", "text").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                parts = [r for i in np.flatnonzero(langs == lang) for r in packed_runs(batch.column(1)[int(i)].as_py())]
                runs, n = np.unique(np.concatenate(parts), return_counts=True) if parts else ([], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(runs), pa.string()), pa.array(np.asarray(runs, np.uint64).view(np.int64)),
                     pa.array(n, pa.int64())], ["lang", "run", "n"])

    counted = sample.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    model = build_model({lang: (rows["run"].to_numpy().view(np.uint64), rows["n"].to_numpy())
                         for lang, rows in counted.groupby("lang")})
    if model.languages:
        own = identify_languages(sample.withColumn("doc_id", F.lit(0)), model)
        model.limits = {r["lang_pred"]: r["most"] for r in own.groupBy("lang_pred").agg(
            F.percentile_approx("entropy", 0.995, 10_000).alias("most")).collect()}
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, entropy, reliable`` for every row, from the whole text alone.

    ``und`` with score 0 stands for texts that are null or have no letter, and for all texts if no language was
    learned. ``reliable`` is false where even the best language explains the text worse than it does its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                costs, n = entropies(model, text.as_py())
                if not n or not model.languages:
                    rows.append((UNKNOWN, 0.0, None, False))
                    continue
                best = int(costs.argmin())
                odds = np.exp((costs[best] - costs) * min(n, 20))
                limit = model.limits.get(model.languages[best], np.inf)
                rows.append((model.languages[best], float(1 / odds.sum()), float(costs[best]), bool(costs[best] <= limit)))
            columns = list(zip(*rows)) or [[], [], [], []]
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                                             ["doc_id", "lang_pred", "score", "entropy", "reliable"])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
                                  "entropy double, reliable boolean")
