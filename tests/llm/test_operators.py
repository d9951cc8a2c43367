"""The operators on small rows made up for the tests, odd ones included, against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackside.llm import cuckoo, decontaminate, fingerprints, html_text, language, licenses, line_dedup, mixing, simhash, toxicity
from trackside.llm.labelled_pages import labelled_pages

SCHEMA = "doc_id long, text string, source string, mix_slot string, gone string, fp int"
LINE = "This line stands in several documents."


def _texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(5, 80))) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", f"x\n{LINE}\ny", f" {LINE.upper()}\t\nz", f"{LINE}\n{LINE}", None, "", " \n ", "K Ünder CC\nBY 4.0",
              "All rights  reserved. all RIGHTS reserved", "word " * 20_000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 4}", "x", "y", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def test_license_notices_need_the_name_of_the_license(spark):
    texts = {"Released under the BSD license": "", "Subject to the terms of the GNU General Public License": "gpl",
             "licensed under the GPL license version 2 0": "", "It was released under the MIT license.": "mit"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.license_matches(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_license_phrases_match_a_plain_search(docs):
    for row in licenses.license_matches(docs).collect():
        words, starts = _words(_texts()[row.doc_id]), []
        for phrase in licenses.PHRASES:
            p = phrase.split()
            starts += [i for i in range(len(words)) if words[i:i + len(p)] == p]
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_benchmark_windows_match_a_plain_search(spark, docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast_bytes)
    texts = _texts()
    items = [(1, texts[3]), (2, texts[3]), (3, " ".join(texts[5].split()[1:4])), (4, None), (5, ""), (None, texts[7])]
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    found = decontaminate.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        words = _words(texts[row.doc_id])
        hit = {i + k for n in {len(g) for g in windows} for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in windows for k in range(n)}
        quoted = {str(item) for i in range(len(words)) for n in {len(g) for g in windows}
                  for item in windows.get(tuple(words[i:i + n]), ()) if item is not None}
        digest = hashlib.sha256(",".join(sorted(quoted)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.contaminated, row.n_items, row.items_sha256) == (len(words), len(hit), bool(hit), len(quoted), digest)


def test_repeated_lines_go_and_come_back(docs):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[42] == ("x\ny", 3, 1) and got[43] == ("z", 2, 1) and got[44] == (f"{LINE}\n{LINE}", 2, 0) and got[45] == ("", 1, 0)
    index = line_dedup.add_documents(line_dedup.index_lines(docs.where("doc_id < 43")), docs.where("doc_id >= 43"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(index.counts) == rows(line_dedup.index_lines(docs).counts)
    fewer = line_dedup.remove_documents(index, docs.where("doc_id = 44"))
    assert line_dedup.drop_repeated_lines(docs.where("doc_id != 44"), fewer).agg(F.sum("n_dropped")).first()[0] == 0


def test_cuckoo_filter_has_no_false_negatives():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2 ** 63, 5000, np.int64).astype(np.uint64))
    table = cuckoo.empty(hashes.size)
    assert cuckoo.insert(table, hashes) and cuckoo.contains(table, hashes).all()
    cuckoo.delete(table, hashes[:2500])
    assert cuckoo.contains(table, hashes[2500:]).all() and cuckoo.contains(table, hashes[:2500]).mean() < 0.01


def test_fingerprint_links_equal_all_pairs(spark):
    rng = random.Random(5)
    fps = {rng.getrandbits(64) for _ in range(60)}
    for x in list(fps)[:20]:  # chains and one crowded neighbourhood
        fps |= {x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60 if x % 7 == 0 else 3)}
    fps = np.array(sorted(fps), np.uint64)
    label = {int(x): int(x) for x in fps}

    def top(x):
        while label[x] != x:
            x = label[x]
        return x
    for i, a in enumerate(fps):
        for b in fps[i + 1:][np.bitwise_count(fps[i + 1:] ^ a) <= 4]:
            label[top(int(b))] = top(int(a))
    cells = simhash.grid_cells(fps, 4)
    a, b = simhash.cell_links(*cells, 4)
    other = {int(x): int(x) for x in fps}
    expected = {frozenset(x for x in label if top(x) == r) for r in {top(x) for x in label}}
    label = other
    for x, y in zip(a, b):
        label[top(int(x))] = top(int(y))
    assert {frozenset(x for x in label if top(x) == r) for r in {top(x) for x in label}} == expected


def test_near_duplicates_keep_one_of_each_group(docs):
    kept = {r.doc_id for r in simhash.one_of_each_group(docs.union(docs.where("doc_id = 0"))).collect()}
    assert 0 in kept and 40 not in kept and 45 in kept and not kept & {46, 47}


def test_near_duplicates_keep_different_texts_with_null_or_repeated_ids(spark):
    a, b, c, d = _texts()[:4]
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, c), (None, d)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, None), (b, None), (c, 1), (d, 1)])


def test_mix_keeps_every_row_and_every_share(docs):
    mixed = mixing.mix_sources(docs, block_size=50, cycle=20).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(_texts())))
    quotas = {0: 7, 1: 2, 2: 11}
    slots = {x: s for s, xs in mixing.deadline_order(quotas).items() for x in xs}
    assert sorted(slots) == list(range(20))
    for t in range(21):
        assert all(abs(sum(slots[x] == s for x in range(t)) - t * q / 20) < 1 for s, q in quotas.items())


def test_mix_holds_target_weights_on_small_sources(spark):
    rows = [(i, "x" * 9, "big" if i < 300 else "small" if i < 340 else "tiny") for i in range(345)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"big": 0.5, "small": 0.4, "tiny": 0.1}
    order = [r.source for r in sorted(mixing.mix_sources(made, weights, block_size=10).collect(), key=lambda r: r.mix_slot)]
    left, start = {s: order.count(s) for s in weights}, 0
    while left:
        total, seen = sum(weights[s] for s in left), dict.fromkeys(left, 0)
        for n, source in enumerate(order[start:], 1):
            seen[source] += 1
            assert all(abs(seen[s] - n * weights[s] / total) < 1 for s in left)
            if seen[source] == left[source]:
                break
        start, left = start + n, {s: left[s] - seen[s] for s in left if left[s] > seen[s]}
    assert start == len(order)


def test_toxicity_learns_from_labels(spark, docs):
    rows = [(100 + i, f"some plain text number {i}" + (" grubble" if i % 3 == 0 else ""), i % 2, int(i % 3 == 0)) for i in range(120)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = toxicity.learn_toxicity(made, made.drop("text"), ["quality", "toxic"])
    assert {r.doc_id for r in toxicity.without_toxic(made, chain, "toxic").collect()} == {r[0] for r in rows if not r[3]}
    assert toxicity.score_toxicity(docs, chain).count() == len(_texts())
    assert toxicity.learn_toxicity(made, made.drop("text").limit(0), ["toxic"]).vocabulary == {}


def test_languages_and_texts_without_letters(spark, docs):
    rows = [(i, ("the house and the garden " if i % 2 else "das haus und der garten ") * 5, "en" if i % 2 else "de") for i in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the garden"), (2, "der garten und"), (3, None), (4, "12 !?"), (5, "")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_languages_without_labelled_rows(spark):
    rows = spark.createDataFrame([(1, "the garden", None), (2, None, None)], "doc_id long, text string, lang string")
    for labelled in (rows, rows.limit(0)):
        found = language.identify_languages(rows, language.learn_languages(labelled)).collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2


def test_stages_keep_columns_named_like_their_own(spark, docs):
    names = ["_id", "_hash", "_gone", "_row", "_base", "_source", "_first", "_size", "_order", "_part", "_s", "_slot", "doc"]
    wide = docs.drop("mix_slot").withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    benchmark = spark.createDataFrame([(1, _texts()[3])], "item_id long, text string")
    for stage in (line_dedup.drop_repeated_lines, simhash.one_of_each_group, mixing.mix_sources,
                  lambda df: decontaminate.remove_contaminated(df, benchmark)):
        kept = stage(wide).select("doc_id", *names).collect()
        assert kept and all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)


def test_page_text_on_unseen_layouts():
    model, right, total = html_text.default_field(), 0, 0
    for page in labelled_pages(100, seed=99):
        blocks = html_text.page_blocks(page)
        right += sum((b.label == "1") == keep for b, keep in zip(blocks, model.decode(blocks)))
        total += len(blocks)
    assert right / total > 0.97
    page = '<nav><a href=x>Menu</a></nav><article><h1>T&amp;T</h1><p>One  two<br>three, and so on.<script>"</p>"</script><p>Four.</article><footer>&copy; x</footer>'
    assert html_text.main_text(page, model) == "T&T\n\nOne two three, and so on.\n\nFour."
    assert html_text.main_text(None, model) == html_text.main_text("", model) == ""


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<b>", ""])
def test_page_without_head_end_tag_shows_its_text(start):
    page = f"<html><head><meta charset=utf-8><title>Name</title> <style>p {{}}</style>\n{start}One two.<p>Three."
    assert [b.text for b in html_text.page_blocks(page)] == ["One two.", "Three."]


def test_fingerprints_follow_shared_text(docs):
    rows = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprint(docs).collect()}
    assert rows[0] == rows[40] and rows[45] == rows[46]
    plain = [(i, {int(h) for _, hs in fingerprints.anchors(_texts()[i]) for h in hs}) for i in range(10)]
    assert all(a & b == set() for i, a in plain for j, b in plain if i < j)


def test_moved_passages_are_less_alike_than_copies(docs):
    rng = random.Random(11)
    parts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(5)]
    marks = lambda order: fingerprints.fingerprint(" ".join(parts[i] for i in order))
    original, other = marks([0, 1, 2, 3]), fingerprints.fingerprint(parts[4])
    copy, longer, moved = (fingerprints.match(original, marks(o)) for o in ([0, 1, 2, 3], [0, 1, 4, 2, 3], [3, 2, 1, 0]))
    assert copy == 1 and longer > 0.65 and moved < 0.45 and fingerprints.match(original, other) < 0.1
    marked = fingerprints.with_fingerprint(docs)
    found = marked.alias("a").join(marked.alias("b"), F.col("b.doc_id") == (F.col("a.doc_id") + 40) % 51).select(
        "a.fingerprint", F.col("b.fingerprint").alias("other"), fingerprints.likeness("a.fingerprint", "b.fingerprint").alias("like")).collect()
    assert len(found) == 51 and all(r.like == fingerprints.match(r.fingerprint, r.other) for r in found)


def test_anchors_match_their_definition():
    text = "".join(random.Random(12).choices("abcdé", k=400))
    inner = fingerprints._runs(np.array([ord(c) for c in text], np.uint64), fingerprints.S)
    width = fingerprints.K - fingerprints.S + 1
    expected = [i for i in range(len(text) - fingerprints.K + 1) if min(inner[i:i + width]) in (inner[i], inner[i + width - 1])]
    assert [int(at) for ats, _ in fingerprints.anchors(text) for at in ats] == expected


def test_different_short_texts_have_different_fingerprints():
    rng = random.Random(7)
    texts = {"".join(rng.choices("abcdefgh ", k=n)) for n in range(1, 30) for _ in range(20)}
    marks = {fingerprints.fingerprint(t) for t in texts}
    assert len(marks) == len(texts) and fingerprints.fingerprint("") not in marks
