"""Benchmark phrases, licence notices, the quality classifier and the language model."""

import re

import numpy as np

from panelcast.llm import license_scan, masked_lm, phrase_index, quality_classifier
from panelcast.llm.text import document_key
from pyspark.sql import functions as F
from tests.llm.corpus import corpus, odd_rows, prose


def test_exact_phrases_match_brute_force(spark):
    item = prose(70, 25)
    words = item.split(" ")
    items = [(1, item), (2, item), (3, "short one"), (4, None), (5, ""), (None, prose(71, 12)), (6, "one")]
    rows = odd_rows() + [(20, prose(1, 30) + " " + item.upper() + " tail", "a"), (21, "x " + " ".join(words[3:14]), "a"),
                         (22, " ".join(words[:9]), "a"), (23, "a Short, one two", "a"),
                         (24, " ".join(words[:6] + ["inserted"] + words[6:12]), "a")]
    docs = corpus(spark, rows)
    keyed = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    hits, matched = phrase_index.find_phrases(keyed.select("key", "text"), spark.createDataFrame(items, "item_id long, text string"))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = {65 + k: 97 + k for k in range(26)}
    phrases = {}
    for i, text in items:
        w = split.findall((text or "").translate(low))
        for k in range(max(1, len(w) - 9)) if w else ():
            phrases.setdefault(tuple(w[k:k + 10]), set()).add(None if i is None else str(i))
    expected, expected_items = {}, {}
    for i, text, _ in rows:
        w, hit, found = split.findall((text or "").translate(low)), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in phrases:
                    hit.update(range(k, k + n))
                    found |= phrases[tuple(w[k:k + n])]
        expected[i], expected_items[i] = len(hit), found
    found = {r.doc_id: r.n_hit for r in keyed.join(hits, "key", "left").collect()}
    assert {i: n or 0 for i, n in found.items()} == expected
    by_doc = {}
    for r in keyed.join(matched, "key").collect():
        by_doc.setdefault(r.doc_id, set()).add(r.item)
    assert by_doc == {i: s for i, s in expected_items.items() if s}
    near = {r.doc_id for r in keyed.join(hits.filter("near_items > 0"), "key").collect()}
    assert 24 in near and 22 not in near
    kept = phrase_index.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, n in expected.items() if not n}


def test_licence_notices_are_found_as_by_brute_force(spark):
    notices = license_scan.NOTICES
    rows = odd_rows() + [(100 + k, f"{prose(k, 37 * k)} {text.upper()} {prose(k + 50, 200)}", "a")
                         for k, text in enumerate(notices.values())]
    rows += [(200, "all rights are reserved", "a"), (201, "All rights reserved", "a"), (202, "rights reserved all", "a")]
    found = license_scan.scan_licenses(corpus(spark, rows), license_scan.notice_templates(spark)).collect()

    def shingles(text: str | None, n: int) -> set[tuple]:
        words = re.findall("[a-z0-9]+", (text or "").lower())
        return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}

    expected = set()
    for name, notice in notices.items():
        n = min(5, len(re.findall("[A-Za-z0-9]+", notice)))
        wanted = shingles(notice, n)
        expected |= {(i, name) for i, text, _ in rows if len(wanted & shingles(text, n)) >= 0.8 * len(wanted)}
    assert {(r.doc_id, r.license) for r in found} == expected
    assert {(100 + k, name) for k, name in enumerate(notices)} | {(201, "all-rights-reserved")} <= expected


def test_classifier_separates_held_out_texts(spark):
    good = [(i, prose(i, 60)) for i in range(200)]
    bad = [(i, prose(i, 60).replace(" ", " | ")) for i in range(200, 400)]
    docs = spark.createDataFrame(good + bad + [(900, None), (901, "")], "id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 4] + [(5, None)], "id long, label int")
    scores = {r.id: r.score for r in quality_classifier.score_documents(docs, quality_classifier.fit(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i < 200) for i in range(0, 400, 4))
    assert 0 <= scores[900] == scores[901] <= 1


def test_language_model_gradients_match_differences():
    rng = np.random.default_rng(3)
    weights = masked_lm.initial_weights().astype(np.float64)
    around, tokens = rng.integers(0, masked_lm.IDS, (4, 30)), rng.integers(0, masked_lm.IDS, 30)

    def loss() -> float:
        _, groups, members = masked_lm.predict(masked_lm.layers(weights), around, tokens)
        row = np.arange(30)
        return -float(np.log(groups[row, tokens // masked_lm.GROUP_SIZE] * members[row, tokens % masked_lm.GROUP_SIZE]).mean())

    slopes = masked_lm.gradients(masked_lm.layers(weights), around, tokens)
    flat = np.concatenate([slopes[name].ravel() for name in masked_lm.SHAPES])
    for k in [*np.argsort(-np.abs(flat))[:5], len(weights) - 1, len(weights) - 2100]:
        weights[k] += 1e-5
        up = loss()
        weights[k] -= 2e-5
        down = loss()
        weights[k] += 1e-5
        assert abs((up - down) / 2e-5 - flat[k]) < 1e-5


def test_language_model_prefers_the_order_it_has_seen(spark):
    sentence = "the small cat sat on the old mat and looked at a red bird".split()
    rows = [(i, " ".join(sentence * 20), "a") for i in range(900)] + odd_rows()[:7]
    words, weights = masked_lm.train(corpus(spark, [(i, f"{t} {i}" if t else t, s) for i, t, s in rows]).coalesce(2))
    test = spark.createDataFrame([(1, " ".join(sentence * 3)), (2, " ".join(sorted(sentence * 3))), (3, None), (4, " ")],
                                 "doc_id long, text string")
    scores = {r.doc_id: r for r in masked_lm.score_documents(test, words, weights).collect()}
    assert scores[1].mean_log_likelihood > scores[2].mean_log_likelihood + 0.5
    assert scores[3].log_likelihood == scores[4].log_likelihood == 0 and scores[3].mean_log_likelihood is None


def test_words_of_one_hashed_id_share_its_probability(spark):
    words = [f"w{k}" for k in range(6000)]
    lines = [" ".join(words[:masked_lm.FREQUENT] * 60)] + [" ".join(words[k::7]) for k in range(7)]
    lines += [" ".join(words[masked_lm.FREQUENT:masked_lm.FREQUENT + 900] * 40)]
    vocabulary = masked_lm.learn_words(corpus(spark, [(k, line, "a") for k, line in enumerate(lines)]))
    entries, bucket = masked_lm.Entries(vocabulary.words), {}
    for word in words:
        bucket.setdefault(int(vocabulary.ids[entries[word]]), []).append(float(np.exp(vocabulary.log_shares[entries[word]])))
    assert len(vocabulary.words) == masked_lm.FREQUENT + 900
    shared = {i: shares for i, shares in bucket.items() if i <= masked_lm.HASHED}
    assert all(0.49 < sum(shares) < 1 for shares in shared.values())
    assert any(max(shares) > 30 * min(shares) for shares in shared.values())


def test_language_model_counts_words_as_the_corpus_does_and_replaces_columns(spark):
    docs = spark.createDataFrame([(1, "a\u00a0b c\x1cd\te", "old"), (2, None, "old")], "doc_id long, text string, n_tokens string")
    scores = {r.doc_id: r for r in masked_lm.score_documents(docs, *masked_lm.train(docs)).collect()}
    assert (scores[1].n_tokens, scores[2].n_tokens) == (3, 0)


def test_empty_tables(spark):
    docs = corpus(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.drop_contaminated(docs, items).count() == 0
    assert phrase_index.drop_contaminated(corpus(spark, odd_rows()), items).count() == len(odd_rows())
    assert license_scan.scan_licenses(docs, license_scan.notice_templates(spark)).count() == 0
    assert masked_lm.score_documents(docs, *masked_lm.train(docs)).count() == 0
