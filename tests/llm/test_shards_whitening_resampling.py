"""Sharding, whitening and resampling on small rows made up for the tests, against plain Python and numpy."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackside.llm import bidiagonal, resampling, sharding, whitening


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_shuffle_is_a_permutation(spark, n):
    order = [r[0] for r in spark.range(n).select(sharding.shuffled_number(spark, F.col("id"), n, seed=3)).collect()]
    assert sorted(order) == list(range(n))
    if n == 1000:
        assert abs(np.corrcoef(order, range(n))[0, 1]) < 0.15
        assert order != [r[0] for r in spark.range(n).select(sharding.shuffled_number(spark, F.col("id"), n, seed=4)).collect()]


def test_shards_are_even_gapless_and_repeatable(spark, workdir):
    rows = [(None if i % 50 == 0 else i // 2, "same" if i % 3 == 0 else None if i == 7 else str(i), i, i) for i in range(101)]
    made = spark.createDataFrame(rows, "doc_id long, text string, slot int, _place int")
    deal = lambda df: sorted(map(tuple, sharding.deal_to_shards(df, 8, seed=1).select("doc_id", "text", "shard", "slot").collect()), key=repr)
    dealt = deal(made)
    for shard in range(8):
        slots = sorted(r[3] for r in dealt if r[2] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (12, 13)
    assert deal(made.repartition(5, "text")) == dealt
    assert sharding.deal_to_shards(made, 8).columns == ["doc_id", "text", "_place", "slot", "shard"]
    assert deal(made.limit(0)) == []
    sharding.write_shards(sharding.deal_to_shards(made, 8), f"{workdir}/shards")
    assert spark.read.parquet(f"{workdir}/shards").count() == 101


MATRICES = {
    "plain": lambda rng, q: rng.normal(size=(300, 24)),
    "graded": lambda rng, q: rng.normal(size=(300, 24)) * 10.0 ** -np.arange(24),
    "equal values": lambda rng, q: np.diag([5.0] * 4 + [3.0] * 4 + [1.0] * 16) @ q,
    "nearly equal values": lambda rng, q: np.diag(np.r_[5 + 1e-9 * np.arange(8), np.ones(16)]) @ q,
    "identity": lambda rng, q: np.eye(24),
    "rank three": lambda rng, q: rng.normal(size=(300, 3)) @ rng.normal(size=(3, 24)),
    "nothing": lambda rng, q: np.zeros((30, 24)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_vectors(name):
    rng = np.random.default_rng(2)
    r = np.linalg.qr(MATRICES[name](rng, np.linalg.qr(rng.normal(size=(24, 24)))[0]), mode="r")
    values, vectors = bidiagonal.right_singular(r, 8)
    top = max(values[0], 1e-300)
    assert np.abs(values - np.linalg.svd(r, compute_uv=False)[:8] ** 2).max() <= 1e-12 * top
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-9
    assert np.abs(r.T @ (r @ vectors) - vectors * values).max() <= 1e-11 * top


def test_small_singular_values_keep_their_accuracy():
    diagonal, above = 10.0 ** -np.arange(12.0), np.full(11, 1e-3) * 10.0 ** -np.arange(11.0)
    found = bidiagonal.squared_singular_values(diagonal, above)
    assert abs(np.prod(np.sqrt(found) * 10.0 ** np.arange(12.0)) - 1) < 1e-12


def _vectors():
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(200, 10)) @ rng.normal(size=(10, 10)) * 0.1).astype(np.float32)
    good[50:120] = good[0]
    odd = [None, [None] * 10, [1.0] * 9 + [math.nan], [1.0] * 9 + [math.inf], [1.0] * 9 + [None], [], [0.5] * 3]
    return good, odd


def test_whitening_equals_an_eigenvalue_solver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "STACK", 3)  # several rounds of stacking
    good, odd = _vectors()
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(13)
    usable = whitening.usable_vectors(table)
    fit = whitening.learn_whitening(usable)
    found = whitening.whiten(usable, fit).toPandas()
    x = np.floor(1024 * good.astype(float)).astype(int) + 100000
    n, centred = len(x), x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(200)) and list(table.columns) == list(range(1, 9))
    assert np.abs(np.abs(table.to_numpy()) - np.abs(centred @ directions / np.sqrt(values))).max() < 1e-8
    exact = ((n * x - x.sum(0)) ** 2).sum(1)
    assert (found.groupby("vec_id").deviation.agg(["min", "max"]).to_numpy() == exact[:, None]).all()
    assert np.allclose(fit.shares, values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert whitening.identity_error(usable, fit) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    flat = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    fit = whitening.learn_whitening(whitening.usable_vectors(flat))
    rows = whitening.whiten(flat, fit).collect()
    assert len(rows) == 10 and all(r.whitened is None and r.deviation == 0 for r in rows) and whitening.identity_error(flat, fit) == 0
    none = whitening.usable_vectors(flat.limit(0))
    assert whitening.whiten(none, whitening.learn_whitening(none)).count() == 0


def _expected_draw(docs, target, percent, min_words, seed, ngram, buckets):
    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, ngram + 1) for i in range(len(words) - n + 1)]
    s, t = [0] * buckets, [0] * buckets
    for texts, counts in ((docs, s), (target, t)):
        for _, text in texts:
            for b in found(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        words, features = found(text)
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(words), len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    best = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k for k, r in enumerate(best[:percent * len(best) // 100], 1)}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("ngram,percent", [(1, 10), (2, 35), (1, 100)])
def test_draw_equals_a_full_sort(spark, ngram, percent):
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices(["Apple", "bée", "c3", "do-re", "X"], k=rng.randint(0, 30)))) for i in range(300)] + [(300, None), (301, " ,")]
    target = [(0, "apple c3 apple"), (1, None)]
    made = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, _features int")
    gains = resampling.learn_gains(made, spark.createDataFrame(target, "item_id long, text string"), 50, ngram)
    drawn = resampling.draw_highest(resampling.weigh(made, gains, 50, ngram, seed=9), percent, min_words=5)
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert got == _expected_draw(docs, target, percent, 5, 9, ngram, 50) and "_features" in drawn.columns


def test_draw_with_ties_and_without_rows(spark):
    same = spark.range(1000).select((F.col("id") % 400).alias("doc_id"), F.lit(5).cast("long").alias("score"), F.lit(1).alias("n_words"))
    drawn = resampling.draw_highest(same, 25)
    assert sorted(r["rank"] for r in drawn.where("rank is not null").collect()) == list(range(1, 251))
    assert drawn.count() == 1000 and drawn.where("rank is not null").agg(F.max("doc_id")).first()[0] <= 100
    assert resampling.draw_highest(same.limit(0), 25).count() == 0
