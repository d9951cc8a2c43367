"""License scan: a set-similarity join between license templates and blocks of running text.

A block matches a template if it holds at least ``threshold`` of the template's distinct words. Words are
ordered by how many documents hold them, rarest first. A matching block must then hold one of the
template's first words (prefix filter), enough words at all (length filter), and enough words from
the shared one on (position filter), so frequent words never bring blocks and templates together.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.text import row_hash, words

# Phrases that name a license by standing in the text word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Sentences from common license notices, found in reworded form as well.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons license": "creative-commons",
    "subject to the terms of the mozilla public license": "mpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
}

# Words that name a license. A notice with such words is found only where they stand too, as the rest also fits other licenses.
NAMES = {"apache", "mit", "creative", "commons", "mozilla"}


def _shared(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` with its license phrases and matched templates.

    Columns: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``. ``n_base`` counts the places
    where a phrase stands word for word; ``labels`` adds those of all matched templates; ``score`` is the
    largest share of a template found in one block. Null and empty texts have no words and no labels. Repeated
    rows are reported each; other columns are not used.
    """
    templates = [(i, label, re.findall(r"[a-z0-9]+", text.lower()), exact)
                 for i, (text, label, exact) in enumerate([*((t, x, True) for t, x in phrases.items()), *((t, x, False) for t, x in notices.items())])]
    vocabulary = sorted({w for *_, ws, _ in templates for w in ws})
    step = max(len(ws) for *_, ws, _ in templates)
    known = F.array(*map(F.lit, vocabulary))
    keyed = docs.select("doc_id", row_hash("text").alias("_row"), words(F.col("text")).alias("_w"))
    counted = keyed.select("doc_id", "_row", F.size("_w").cast("long").alias("n_words"),
                           F.array_intersect(known, "_w").alias("_held")).checkpoint()
    held_by = dict.fromkeys(vocabulary, 0) | {r["w"]: r["count"] for r in counted.select(F.explode("_held").alias("w")).groupBy("w").count().collect()}
    order = sorted(vocabulary, key=lambda w: (held_by[w], w))
    by_rarity = F.array(*map(F.lit, order))

    prefixes = []
    for i, _, ws, exact in templates:
        need = len(set(ws)) if exact else math.ceil(threshold * len(set(ws)))
        ranked = sorted(set(ws), key=order.index)
        prefixes += [(i, ranked, ws, exact, need, sorted(NAMES & set(ws)), w) for w in ranked[:len(ranked) - need + 1]]
    spark = docs.sparkSession
    prefix = spark.createDataFrame(prefixes, "template int, tokens array<string>, phrase array<string>, exact boolean, need int, names array<string>, word string")

    # Blocks of 2 * step words start every step words, so that any template fits into one.
    hits = (keyed.select("doc_id", "_row", "_w", F.posexplode_outer("_w").alias("_at", "_word"))
            .join(F.broadcast(prefix), F.col("_word") == F.col("word"))
            .select("doc_id", "_row", "_w", "template", "tokens", "phrase", "exact", "need", "names", "word",
                    F.explode(F.array(F.floor(F.col("_at") / step), F.floor(F.col("_at") / step) - 1)).alias("block"))
            .where("block >= 0")
            .select("doc_id", "_row", "template", "tokens", "phrase", "exact", "need", "names", "word", "block",
                    F.slice("_w", (F.col("block") * step + 1).cast("int"), 2 * step).alias("words")).checkpoint())
    in_order = F.array_intersect(by_rarity, "words")
    close = hits.where((F.size(F.array_distinct("words")) >= F.col("need"))
                       & (F.size(in_order) - F.array_position(in_order, F.col("word")) + 1 >= F.col("need"))
                       & (_shared(F.col("tokens"), F.col("words")) >= F.col("need"))
                       & (_shared(F.col("names"), F.col("words")) == F.size("names")))
    close = close.dropDuplicates(["doc_id", "_row", "template", "block"])

    at = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(step)) - 1)
    places = F.when(F.col("exact"), F.filter(at, lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase")))
    label = F.create_map(*[F.lit(x) for i, name, *_ in templates for x in (i, name)])
    found = close.select("doc_id", "_row", label[F.col("template")].alias("label"), "exact",
                         F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: i + F.col("block") * step).alias("places"),
                         (_shared(F.col("tokens"), F.col("words")) / F.size("tokens")).alias("share"))
    found = found.where(~F.col("exact") | (F.size("places") > 0))
    per_doc = found.groupBy("doc_id", "_row").agg(
        F.sum(F.size("places")).alias("n_base"), F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("_base"), F.collect_set("label").alias("_all"), F.max("share").alias("score"))
    same = F.col("c.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("c._row") == F.col("f._row"))
    listed = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return counted.alias("c").join(per_doc.alias("f"), same, "left").select(
        "c.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), listed("_base").alias("base_labels"), listed("_all").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
