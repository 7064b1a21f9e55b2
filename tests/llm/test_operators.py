"""Each text operator against a plain version of itself, over small texts made up for the tests."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from headway.llm import (boilerplate, components, decontamination, language_model, licenses, packing, quality, repeats,
                         rules, simhash, toxicity)
from headway.llm.words import Words

DOCS = "doc_id long, text string, lang string, source string, score double, row long, component_id long"


def _words(rng, n, stem="w"):
    return " ".join(f"{stem}{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Normal texts, copies, near copies, a very long one, repeated words, empty and null ones."""
    rng = random.Random(5)
    own = [_words(rng, rng.randrange(10, 120)) for _ in range(60)]
    own += [own[0], own[0], own[1] + " end", own[2] + "\n" + own[3], _words(rng, 30_000), "again " * 200,
            "", None, " \t\n", "one", "Äpfel ÉTÉ été x\x0by", "a\nb\na\n\n b\na"]
    return own


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like those of the operators, one row twice and a null id."""
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 12}", 1.0, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[7], "en", "s1", None, None, None)], DOCS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeats_match_a_search_of_all_strings(spark, docs):
    own = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for most in (repeats.MOST_STRETCHES, 1):
        got = repeats.without_repeats(docs, 60, most)
        seen = Counter(t[i:i + 60] for _, t in own for i in range(len(t) - 59))
        want = []
        for key, t in own:
            gone = np.zeros(len(t), bool)
            for i in range(len(t) - 59):
                if seen[t[i:i + 60]] > 1:
                    gone[i:i + 60] = True
            want.append((key, len(t), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
        assert _rows(got.select("doc_id", "n_bytes", F.sha2("kept", 256))) == sorted(want, key=repr)


def test_simhash_components_match_all_pairs(docs):
    def plain(text):
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), seed=42) for i in range(max(len(w) - 2, min(len(w), 1)))]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [(r.doc_id, plain(r.text)) for r in docs.collect()]
    groups = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints):
            if (a ^ b).bit_count() <= 3 and groups[i] != groups[j]:
                groups = [groups[i] if g == groups[j] else g for g in groups]
    least = {g: min(k for (k, _), o in zip(prints, groups) if o == g and k is not None) for g in set(groups)}
    assert _rows(simhash.near_duplicates(docs)) == sorted(
        ((k, f"{p:016x}", least[g]) for (k, p), g in zip(prints, groups)), key=repr)


def test_spanning_links_join_close_values():
    values = np.array([0, 7, 63, 0x7777 << 40, -1], np.int64)
    assert {frozenset(x) for x in simhash.spanning_links(values, 3)} == {frozenset((0, 7)), frozenset((7, 63))}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 9)] + [(5, 5)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{100 + i: 100 for i in range(1, 9)}}


def test_decontamination_matches_plain_containment(spark, docs, texts):
    long = texts[64].split()
    items = [(1, " ".join(long[20_000:20_040])), (2, " ".join(long[5:35]) + " new words at its end x y"), (3, "too short"),
             (4, None), (5, texts[10].upper()), (6, "nothing of this is in any of the texts at all")]
    got = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id int, text string"))
    shingles = lambda t: set(zip(*((t or "").lower().split()[i:] for i in range(5))))
    want = [(r.doc_id, i) for r in docs.collect() for i, t in items
            if shingles(t) and len(shingles(t) & shingles(r.text)) >= 0.8 * len(shingles(t))]
    assert want and _rows(got.select("doc_id", "item_id")) == sorted(want, key=repr)


def test_decontamination_finds_all_short_items(spark):
    words = _words(random.Random(8), 3000).split()
    items = [(i, " ".join(words[i * 14:i * 14 + 5 + i % 3])) for i in range(200)]
    got = decontamination.contaminated(spark.createDataFrame([(1, " ".join(words))], "doc_id int, text string"),
                                       spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(r.item_id for r in got.collect()) == list(range(200))


def test_packing_places_each_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.packed(packing.tokenized(docs, path), 256, 4).collect()
    encode = packing.Tokenizer.from_file(path).encode
    want = Counter((r.doc_id, np.array([*encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
                   for r in docs.collect() if r.doc_id not in (None, 5))
    ids = {k: b"".join(bytes(p.ids) for p in sorted((p for p in got if p.doc_id == k), key=lambda p: p.start))
           for k, _ in want}
    assert Counter(ids.items()) == want
    sequences = {}
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        used, count = sequences.get(p.sequence_id, (0, 0))
        assert p.offset == used
        sequences[p.sequence_id] = used + p.length, count + 1
    assert all(n <= 256 and not n & (n - 1) and c <= 4 for n, c in sequences.values())


def test_packer_keeps_the_limit_on_loss():
    packer = packing.Packer(100, 3, 40)
    pieces = [*packer.add((("k", i), 70, 50) for i in range(9)), *packer.finish()]
    loss = Counter()
    for _, start, end, sequence, _ in pieces:
        loss[sequence] += end - max(start, min(end, 50))
    assert sum(end - start for _, start, end, *_ in pieces) == 630 and max(loss.values()) <= 40


def test_rule_counts_and_proven_cutoffs(spark, docs):
    good = docs.select("doc_id").limit(0)
    got = {r.doc_id: r for r in rules.rule_verdicts(docs, good).collect() if r.doc_id is not None}
    assert (got[65].n_words, got[65].n_repeat_words, got[65].kept) == (200, 200, False)
    assert (got[71].n_dup_lines, got[71].word_chars, got[67].n_words) == (2, 5, 0)
    # Of 3000 good texts 40 have a tenth of signs: a cutoff below that would reject too many of them.
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(
        F.lit("word " * 16), F.when(F.col("id") < 40, "####  word ####").otherwise("word")).alias("text"))
    cutoff = rules.proven_cutoffs(rules.measured(many, "lang"), many).first().symbols_cutoff
    assert 8 / 76 < cutoff < 0.2


def test_boilerplate_goes_but_copies_stay(spark):
    rows = [(i, f"own text number {i} of this page\nshared menu", f"s{i}") for i in range(12)]
    rows += [(20 + i, "a whole page\ncopied everywhere", f"s{i}") for i in range(12)] + [(50, None, None), (51, "", "s1")]
    got = {r.doc_id: r for r in boilerplate.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (got[3].text, got[3].lines_removed) == ("own text number 3 of this page", 1)
    assert (got[23].text, got[50].text, got[51].text) == ("a whole page\ncopied everywhere", None, "")


def test_boilerplate_counts_the_sites_of_copied_pages(spark):
    # Five pages, each on two sites of its own: the notice is on ten sites, in five different texts.
    rows = [(i, f"own {i // 2}\nnotice", f"s{i}") for i in range(10)]
    got = {r.doc_id: r.text for r in boilerplate.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"own {i // 2}" for i in range(10)}


def test_boilerplate_goes_from_pages_that_are_mostly_menus(spark):
    menu = "a long menu of links\nand a long notice below it"
    rows = [(i, f"{menu}\nown {i}", f"s{i}") for i in range(12)] + [(20, menu, "s1"), (21, f"{menu}\n \n", "s2")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in boilerplate.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {**{i: (f"own {i}", 2) for i in range(12)}, 20: (menu, 0), 21: (f"{menu}\n \n", 0)}


def test_language_model_base_score(docs, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_WORDS", 100)
    got = language_model.scored_texts(docs, F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))).collect()
    tokens = lambda r: [*(r.text or "").encode().lower().split(), None]
    own = docs.collect()
    seen = Counter(w for r in own if r.doc_id is None or r.doc_id % 7 != 2 for w in tokens(r))
    n, v = sum(seen.values()), len(seen)
    want = sorted((r.doc_id or -1, len(tokens(r)), sum(w in seen for w in tokens(r)), n,
                   round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens(r)), 4)) for r in own)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want


def _tokens(vocabulary, texts):
    return language_model.vocabulary_tokens(vocabulary, Words.of([t.encode() for t in texts]))


def test_language_model_probabilities_add_up():
    words = Words.of([f"w{i}".encode() for i in range(300)])
    vocabulary = language_model.Vocabulary(np.sort(words.hashes.view(np.int64)), np.arange(300) % 17 + 3, 5, np.arange(32))
    model = language_model.LogBilinearModel(vocabulary)
    model.fit(_tokens(vocabulary, ["w1 w2 w3 w4 other " * 200]), np.random.default_rng(1))
    units = np.arange(333)
    for last, before in ((4, 9), (0, 332)):
        each = model.log_probabilities(np.stack([units, np.full(333, last), np.full(333, before)]))
        assert math.isclose((10 ** each).sum(), 1, rel_tol=1e-4)


def test_language_model_keeps_the_most_frequent_words(spark):
    counts = spark.createDataFrame([(i, i) for i in range(1, 1001)], "word long, n long")
    assert language_model.least_count(counts, 5000) == language_model.LEAST_COUNT
    least = language_model.least_count(counts, 100)
    assert 901 <= least <= 960
    assert language_model.least_count(counts, 1) > 960


def test_language_model_learns_word_order(spark):
    """Made-up texts in which each word follows from the one before: their order must matter to the model."""
    rng = random.Random(3)
    follow = [rng.sample(range(200), 3) for _ in range(200)]

    def text():
        out = [rng.randrange(200)]
        while len(out) < 80:
            out.append(rng.choice(follow[out[-1]]))
        return [f"w{w}" for w in out]

    own = [text() for _ in range(3000)]
    shuffled = [rng.sample(t, len(t)) for t in own[-100:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(own + shuffled)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.scored_texts(docs.repartition(4), F.col("doc_id") >= 2900).collect()}
    held = range(2900, 3000)
    mean = lambda ids, column: sum(getattr(got[i], column) for i in ids) / len(ids)
    assert mean(held, "score") > mean(held, "base_score") + 10
    assert all(math.isclose(got[i].base_score, got[i + 100].base_score, rel_tol=1e-6) for i in held)
    assert all(got[i].score > got[i + 100].score for i in held)


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("z/y", "q"), (None, None),
             ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0"), ("a/q.c", "// SPDX-License-Identifier: GPL-3.0")]
    got = licenses.license_scan(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: (r.license, r.license_from) for r in got.collect()} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c/x.py": ("Apache-2.0", "directory"), "z/y": (None, "none"), None: (None, "none"),
        "a/b/COPYING.txt": ("Apache-2.0", "notice"), "a/q.c": ("GPL-3.0", "notice")}


def test_full_licence_texts_are_found(spark):
    texts = {}
    for name, text in licenses.whole_texts():
        texts.setdefault(name, []).append(text)
    full = {name: max(t, key=len) for name, t in texts.items()}
    notice = min(texts["GPL-3.0"], key=len)
    # The holders are made up for the test.
    files = [(f"{name}/LICENSE", f"Copyright 2020 Jane Example\n\n{text}", name) for name, text in full.items()]
    files += [("GPL-2.0/src/a.c", "int a;", "GPL-2.0"), ("x/b.c", f"/* b.c */\n/*\n{notice}*/\nint b;", "GPL-3.0"),
              ("x/c.py", "#!/bin/python\n#\n" + "".join(f"# {x}\n" for x in full["MIT"].splitlines()) + "import re", "MIT"),
              ("x/d.py", "# Adds the two numbers of the list\nx = 1", None)]
    got = licenses.license_scan(spark.createDataFrame([f[:2] for f in files], "path string, text string"))
    assert {r.path: r.license for r in got.collect()} == {path: name for path, _, name in files}


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        bad, toxic = i % 5 == 0, i % 3 == 0
        text = _words(rng, 1, "x") * 60 if bad else _words(rng, 60) + (" vilething " if toxic else " ") + _words(rng, 5)
        rows.append((i, text, "en", int(not bad), int(toxic and not bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    held = F.col("doc_id") % 4 == 2
    for score, truth in ((quality.quality_scores, 3), (toxicity.toxicity_scores, 4)):
        got = {r.doc_id: r.predicted for r in score(df, df, held).where("held_out").collect()}
        assert len(got) == 150 and np.mean([got[r[0]] == r[truth] for r in rows if r[0] in got]) > 0.9


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    df = spark.range(15_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.expr(
        "concat('word', id % 7)").alias("text"), F.expr("int(id % 5 = 0)").alias("toxic"))
    seen, train = [], toxicity.trained

    def trained(texts, number):
        seen.append((texts.count(), number))
        return train(texts.limit(100), 20_000)

    monkeypatch.setattr(toxicity, "trained", trained)
    toxicity.learn(df, df, F.lit(True))
    kept = df.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(4)) != 3).count()
    assert seen == [(kept, kept)] and kept > 11_000


def test_toxicity_deals_few_labels_like_many(spark):
    df = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("word").alias("text"),
                                F.expr("int(id % 5)").alias("toxic"))
    rows = toxicity.labelled_texts(df, df.unionByName(df), F.col("doc_id") % 4 != 2)
    assert sorted(r.toxic for r in rows.collect()) == sorted(i % 5 for i in range(40) if i % 4 != 2 and i % 5 < 2)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_operators_take_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    held = F.lit(False)
    for df in (repeats.without_repeats(none), simhash.near_duplicates(none), boilerplate.without_boilerplate(none),
               rules.rule_verdicts(none, none), packing.packed_documents(none), language_model.scored_texts(none, held),
               quality.quality_scores(none, labels, held), toxicity.toxicity_scores(none, labels, held),
               licenses.license_scan(none.withColumn("path", F.lit("a"))),
               decontamination.contaminated(none, none.select(F.col("doc_id").alias("item_id"), "text"))):
        assert df.collect() == []
