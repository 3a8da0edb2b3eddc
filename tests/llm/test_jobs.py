"""The corpus jobs over whole folders of small tables, against plain Python."""

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from panelcast.llm import queries
from tests.llm.corpus import corpus, odd_rows, prose
from tests.llm.test_rules_and_mixing import expected_counts

ITEM = prose(800, 14).replace("\n", " ")
SHORT_ITEM = "four words, no more"
NOTICE = "Subscribe to our letters for news of every kind"


def rows():
    """Clean texts, odd ones, and some of every kind that a job looks for."""
    out = [(i, t, s) for i, t, s in odd_rows()]
    out += [(100 + i, f"{prose(i, 60)}\n{NOTICE}\n{prose(i + 300, 50)}", f"s{i % 12}") for i in range(60)]
    out += [(200, f"{prose(700, 40)} {ITEM} {prose(701, 40)}", "s1"), (201, f"{prose(702, 40)} Four WORDS no more {ITEM}", "s2")]
    out += [(300 + i, prose(703, 120), f"s{i}") for i in range(5)] + [(310, "la " * 80, "s3"), (311, "too short", "s4")]
    return out


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    corpus(spark, rows()).write.parquet(f"{path}/documents.parquet")
    items = [("m2", ITEM), ("m10", SHORT_ITEM), ("m3", None), ("m4", " "), ("m5", prose(801, 20))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    # Document 101 has both labels.
    labels = [(100 + i, i % 2, 0) for i in range(60)] + [(101, 0, 0), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def as_tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({65 + k: 97 + k for k in range(26)}))


def test_verdicts_follow_the_base_rules(spark, folder):
    expected = []
    for i, text, _ in rows():
        counts = expected_counts(text)
        expected.append((i, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0]))
    found = queries.judge_documents(spark, folder)
    assert as_tuples(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed") == sorted(expected, key=repr)
    assert found.filter("base_failed and kept").count() == 0


def test_benchmark_hits_match_brute_force(spark, folder):
    items = {"m2": plain_words(ITEM), "m10": plain_words(SHORT_ITEM), "m5": plain_words(prose(801, 20))}
    expected = []
    for i, text, _ in rows():
        words, hit, names = plain_words(text), set(), set()
        for name, item in items.items():
            n = min(10, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)}
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((i, len(words), len(hit), len(names), digest, bool(hit)))
    assert {e[3] for e in expected} == {0, 1, 2}
    found = queries.find_benchmark_text(spark, folder)
    assert as_tuples(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected, key=repr)


def test_repeated_bytes_match_brute_force(spark, folder):
    texts = [(i, (t or "").encode()) for i, t, _ in rows()]
    seen = Counter(t[k:k + 400] for _, t in texts for k in range(len(t) - 399))
    expected = []
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert any(e[2] for e in expected)
    found = queries.remove_repeats(spark, folder)
    assert as_tuples(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=repr)


def test_mix_takes_about_the_target_of_every_source(spark, folder):
    found = queries.mix_sources(spark, folder).collect()
    sizes = sorted((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in rows())
    assert sorted((r.doc_id, r["size"]) for r in found) == sizes
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in found)
    sources = {i: s for i, _, s in rows()}
    targets = {sources[r.doc_id]: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(n for _, n in sizes))
    for source, target in targets.items():
        members = [r for r in found if sources[r.doc_id] == source]
        # Whole copies come no nearer than half a document.
        assert abs(sum(r.taken for r in members) - target) <= max(r["size"] for r in members) / 2


def test_every_document_gets_a_quality_score_although_labels_contradict(spark, folder):
    found = queries.rate_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _, _ in rows())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= queries.GOOD_SCORE) for r in found)


def test_pipeline_applies_every_stage_to_what_the_last_one_kept(spark, folder):
    made = corpus_pipeline.run(spark, folder)
    assert made.columns == corpus(spark, []).columns
    texts = {}
    for r in made.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert not texts.keys() & {1, 2, 3, 4, 310, 311}  # too few words or too many repeated ones
    assert not texts.keys() & {200, 201}  # benchmark passages
    assert len(texts.keys() & {300, 301, 302, 303, 304}) <= 1 and len(texts.keys() & {5, 8}) <= 1
    assert all(1 <= len(copies) <= 2 and len(set(copies)) == 1 for copies in texts.values())
    assert not any(NOTICE in copies[0] for copies in texts.values())
    clean = {i: f"{prose(i - 100, 60)}\n{prose(i + 200, 50)}" for i in range(100, 160)}
    assert all(texts[i][0] == clean[i] for i in texts.keys() & clean.keys())
    assert len(texts.keys() & clean.keys()) >= 40
