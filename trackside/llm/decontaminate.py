"""Benchmark decontamination: find and remove training documents that quote test items.

The word n-grams of all test items form a hash table that every task gets; the
documents' word windows are looked up in it as they are read, so the documents
themselves are not shuffled. A hit on the 64-bit hash counts only if the words agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.text import row_hash, words

# Bytes of n-gram text up to which the table goes to every task; above it the lookup is a shuffled join of keys.
BROADCAST_BYTES = 64 << 20


def test_windows(items: DataFrame, ngram: int) -> DataFrame:
    """Every run of ``ngram`` words of every item: ``item_id, gram``.

    An item with fewer words is one run of its own length; one without words has none.
    """
    n = F.size("_w")
    starts = F.sequence(F.lit(1), F.greatest(n - ngram + 1, F.lit(1)))
    return (items.select("item_id", words(F.col("text")).alias("_w")).where(n > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("_w", i, ngram))).alias("gram"))
            .distinct())


def _gram_key() -> Column:
    """The hash of the words' hashes, in order."""
    return F.xxhash64(F.transform("gram", lambda w: F.xxhash64(w)))


def _windows_of(lengths: list[int]) -> Column:
    """Start, length and key of every window of the given lengths, from the word hashes ``_h``."""
    def windows(n: int) -> Column:
        # A window's key chains its words' hashes: slicing the words of a long document would copy them all each time.
        found = F.transform(F.sequence(F.lit(0), F.size("_h") - n), lambda i: F.struct(
            i.alias("start"), F.lit(n).alias("len"), F.xxhash64(*[F.get("_h", i + k) for k in range(n)]).alias("key")))
        return F.when(F.size("_h") >= n, found)
    nothing = F.array().cast("array<struct<start:int,len:int,key:long>>")
    return F.concat(*[F.coalesce(windows(n), nothing) for n in lengths]) if lengths else nothing


def _window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, _row, start, gram``: where a document has a test window, starts counted from 0.

    While the test windows fit into every task, a hit is compared word by word on the spot. Otherwise only the
    windows' keys are shuffled, and the words of documents with equal keys are fetched afterwards.
    """
    grams = windows.select("gram").distinct().select(
        "gram", F.size("gram").alias("_len"), _gram_key().alias("_key")).checkpoint()
    size, lengths = grams.agg(F.sum(F.length(F.array_join("gram", " ")) + 40), F.collect_set("_len")).first()
    held = docs.select("doc_id", row_hash("text").alias("_row"), words(F.col("text")).alias("_w"))
    scan = held.withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w))).select(
        "doc_id", "_row", "_w", F.explode(_windows_of(sorted(lengths))).alias("_at"))
    same_key = (F.col("_at.key") == F.col("_key")) & (F.col("_at.len") == F.col("_len"))
    if (size or 0) <= BROADCAST_BYTES:
        found = scan.join(F.broadcast(grams), same_key)
    else:
        keyed = scan.drop("_w").join(grams, same_key).select("doc_id", "_row", "_at", "gram").checkpoint().alias("k")
        texts = held.dropDuplicates(["doc_id", "_row"]).alias("t")
        found = keyed.join(texts, F.col("k.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("k._row") == F.col("t._row"))).select(
            "k.doc_id", "k._row", "_at", "gram", "_w")
    # The checkpoint keeps the word comparison out of the join, where it would run for every window.
    seen = F.slice("_w", F.col("_at.start") + 1, F.col("_at.len")).alias("_seen")
    return found.select("doc_id", "_row", "_at.start", "gram", seen).checkpoint().where(F.col("_seen") == F.col("gram")).drop("_seen")


def contamination(docs: DataFrame, items: DataFrame, ngram: int = 10) -> DataFrame:
    """One row per document: ``doc_id, _row, n_hit, items`` for documents that quote an item.

    ``n_hit`` counts words inside any quoted window, each once; ``items`` lists the quoted
    ``item_id`` values. ``_row`` is :func:`row_hash` of the text, so repeated ids stay apart.
    """
    windows = test_windows(items, ngram).checkpoint()
    hits = _window_hits(docs, windows).distinct().checkpoint()
    spans = F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.size("gram")).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
    counts = hits.groupBy("doc_id", "_row").agg(covered.alias("n_hit"))
    quoted = (hits.select("doc_id", "_row", "gram").distinct().join(windows, "gram")
              .groupBy("doc_id", "_row").agg(F.collect_set("item_id").alias("items")))
    same = F.col("c.doc_id").eqNullSafe(F.col("q.doc_id")) & (F.col("c._row") == F.col("q._row"))
    return counts.alias("c").join(quoted.alias("q"), same, "left").select("c.doc_id", "c._row", "n_hit", "items")


def contamination_report(docs: DataFrame, items: DataFrame, ngram: int = 10) -> DataFrame:
    """Every row of ``docs`` with its words, hit words and quoted items.

    Null and empty texts have no words and no hits; repeated rows are reported each; items
    with a null id count for ``n_hit`` but are not listed, those without words are never quoted; other columns of ``docs`` are not used.
    """
    found = contamination(docs, items, ngram)
    every = docs.select("doc_id", row_hash("text").alias("_row"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d._row") == F.col("f._row"))
    items_text = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return every.alias("d").join(found.alias("f"), same, "left").select(
        "d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(items_text, F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def remove_contaminated(docs: DataFrame, items: DataFrame, ngram: int = 10) -> DataFrame:
    """``docs`` without the documents that quote a test item; all columns kept."""
    found = contamination(docs, items, ngram).select(F.col("doc_id").alias("_id"), F.col("_row").alias("_hash"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (row_hash("text") == found["_hash"]), "left_anti")
