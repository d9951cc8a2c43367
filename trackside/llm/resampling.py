"""Drawing the documents that look most like a target collection, with some chance left in.

Each feature (a run of words) is hashed to one of a fixed number of buckets. A bucket's gain is the
logarithm of how much more often the target uses it than the documents do, kept in an array of
fixed size; a document weighs the mean gain of its features. Gumbel noise is added, so that the
highest sums are a draw without replacement in which documents count by their weights.

The highest sums are found without sorting all of them: a quantile sketch brackets the cutoff, exact
counts of what lies above and inside prove the bracket or widen it, and only the rows inside are
sorted to find the cutoff.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.text import words
from trackside.operators.ranking import number_rows
from trackside.session import free_name, stored

SKETCH_ACCURACY = 10_000


def features(text: Column, ngram: int = 1) -> Column:
    """All runs of 1 to ``ngram`` consecutive words of a text, repeats included."""
    found = words(text)

    def runs(n: int) -> Column:
        joined = F.transform(F.sequence(F.lit(1), F.size(found) - n + 1), lambda i: F.array_join(F.slice(found, i, n), " "))
        return F.when(F.size(found) >= n, joined).otherwise(F.array().cast("array<string>"))
    return F.concat(found, *map(runs, range(2, ngram + 1)))


def _bucket(feature: Column, buckets: int) -> Column:
    return F.pmod(F.crc32(feature), F.lit(buckets))


def bucket_counts(texts: DataFrame, buckets: int, ngram: int = 1) -> list[int]:
    """How often the texts use each bucket; added up inside every task before anything moves."""
    used = texts.select(F.explode(features(F.col("text"), ngram)).alias("f")).groupBy(_bucket(F.col("f"), buckets).alias("b")).count()
    counts = [0] * buckets
    for row in used.collect():  # one row a bucket at most
        counts[row["b"]] = row["count"]
    return counts


def learn_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, ngram: int = 1) -> Column:
    """The array of bucket gains, in thousandths: positive where ``target`` uses a bucket more than ``docs`` do.

    One is added to every count, so buckets that neither uses gain little either way.
    """
    source, wanted = bucket_counts(docs, buckets, ngram), bucket_counts(target, buckets, ngram)
    pairs = F.split(F.lit(",".join(f"{s} {t}" for s, t in zip(source, wanted))), ",")
    s_total, t_total = F.lit(float(sum(source) + buckets)), F.lit(float(sum(wanted) + buckets))

    def gain(pair: Column) -> Column:
        s, t = (F.element_at(F.split(pair, " "), i).cast("double") for i in (1, 2))
        return F.floor(1000 * F.ln((t + 1) * s_total / ((s + 1) * t_total)))
    gains = docs.sparkSession.range(1).select(F.transform(pairs, gain)).first()[0]
    return F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")


def weigh(docs: DataFrame, gains: Column, buckets: int = 10_000, ngram: int = 1, seed: int = 0) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` (floored mean gain) and ``score`` (weight plus noise).

    A text without words weighs 0. The noise depends on ``seed`` and ``doc_id`` only, so rows that
    repeat a ``doc_id`` share it; a null id has noise of its own.
    """
    found, total = free_name(docs, "_features"), free_name(docs, "_total")
    n = F.col("n_features")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(hashed, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = docs.withColumn(found, features(F.col("text"), ngram)).withColumns(
        {"n_words": F.size(words(F.col("text")) if ngram > 1 else F.col(found)).cast("long"), "n_features": F.size(found).cast("long"),
         total: F.aggregate(found, F.lit(0).cast("long"), lambda sum_, f: sum_ + F.get(gains, _bucket(f, buckets).cast("int")))})
    weight = F.when(n > 0, ((F.col(total) - F.pmod(total, n)) / n).cast("long")).otherwise(0)
    return weighed.withColumn("weight", weight).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))).drop(found, total)


def _bracket(scores: DataFrame, wanted: int, rows: int) -> tuple[int, int, int]:
    """``(low, high, above)``: the ``wanted``-th highest score lies in low..high, and ``above`` rows lie over it."""
    for widen in count():
        margin = 2 * 4 ** widen / SKETCH_ACCURACY
        ends = [min(1.0, max(0.0, 1 - wanted / rows + side)) for side in (-margin, margin)]
        low, high = scores.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above


def draw_highest(weighed: DataFrame, percent: int, min_words: int = 0) -> DataFrame:
    """``weighed`` with ``rank``: 1 for the highest score and so on for ``percent`` % of the rows, null for the others.

    Only rows with at least ``min_words`` words take part and count; the number drawn is rounded down. Ties go to
    the smaller ``doc_id`` (null first); rows equal in both are told apart arbitrarily, but no more are drawn.
    """
    table = stored(weighed.drop("rank"), "weighed")
    taking_part = F.col("n_words") >= min_words
    eligible = table.where(taking_part)
    rows = eligible.count()
    wanted = percent * rows // 100
    nobody = F.lit(None).cast("long")
    if not wanted:
        return table.withColumn("rank", nobody)
    low, high, above = _bracket(eligible, wanted, rows)
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    inside = number_rows(eligible.where(F.col("score").between(low, high)), order, "rank")
    rank = F.col("rank") + above + 1
    over = number_rows(eligible.where(F.col("score") > high), order, "rank").withColumn("rank", F.col("rank") + 1)
    rest = table.where(~taking_part | (F.col("score") < low)).withColumn("rank", nobody)
    return over.unionByName(inside.withColumn("rank", F.when(rank <= wanted, rank))).unionByName(rest)
