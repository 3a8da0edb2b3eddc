"""Repetitions, languages and fill-in-the-middle texts against plain Python on small corpora."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import fill_in_middle, language_id, queries, repetitions
from tests.llm.corpus import corpus, odd_rows, prose


def plain_runs(words, min_length):
    """Every maximal stretch that keeps a period, by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i >= period and j - i + period >= min_length:
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted([s, n, q] for (s, n), q in found.items())


def random_words(rng):
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
    if rng.random() < 0.4 and words:
        period = rng.randint(1, 20)
        words = [words[i % period % len(words)] for i in range(len(words))]
        words[rng.randrange(len(words))] = b"other"
    return words


def test_runs_of_random_words_match_plain_python():
    rng = random.Random(5)
    for min_length in (1, 4, 12):
        texts = [random_words(rng) for _ in range(600)]
        # Words that differ in pairs only: no part repeats three times, but squares are everywhere.
        texts.append([b"%d" % (i.bit_count() % 2) for i in range(512)])
        found = repetitions.find_runs(texts, min_length)
        assert [sorted(runs.tolist()) for runs in found] == [plain_runs(words, min_length) for words in texts]


def test_runs_do_not_depend_on_how_words_arrive():
    rng = random.Random(6)
    for _ in range(200):
        numbers = np.array([hash(word) for word in random_words(rng)], np.int64)
        whole, pieces = repetitions.SquareCatcher(4), repetitions.SquareCatcher(4)
        whole.append(numbers)
        at = 0
        while at < len(numbers):
            size = rng.choice([1, 1, 2, 7])
            pieces.append(numbers[at:at + size])
            at += size
        assert pieces.runs().tolist() == whole.runs().tolist()


def test_collapsed_texts_keep_one_period(spark):
    rows = odd_rows() + [(20, "start " + "na\tna hey " * 6 + "end", "a"), (21, "la\n" * 70_000, "a")]
    found = {r.doc.doc_id: r for r in repetitions.collapse_runs(corpus(spark, rows)).collect()}
    assert found[20].collapsed == "start na na hey end" and [tuple(r) for r in found[20].runs] == [(1, 18, 3)]
    assert found[21].collapsed == "la" and [tuple(r) for r in found[21].runs] == [(0, 70_000, 1)]
    assert found[1].collapsed == found[2].collapsed == found[3].collapsed == ""
    assert found[5].collapsed == " ".join(prose(5, 60).split()) and found[5].doc.key == "k"


def best_by_trying_all(scores, cost):
    return max(itertools.product(range(scores.shape[1]), repeat=len(scores)),
               key=lambda labels: sum(row[k] for row, k in zip(scores, labels)) - cost * sum(a != b for a, b in zip(labels, labels[1:])))


def test_labels_are_the_best_of_all():
    rng = np.random.default_rng(7)
    for _ in range(200):
        bounds = np.concatenate(([0], np.cumsum(rng.integers(0, 6, 5))))
        scores = rng.normal(size=(bounds[-1], 3)) * 2
        labels = language_id.best_labels(scores, bounds, 1.3)
        for a, b in zip(bounds[:-1], bounds[1:]):
            assert a == b or tuple(labels[a:b]) == best_by_trying_all(scores[a:b], 1.3)


# Made-up words with the letters and endings of four invented languages, one of them in Greek letters.
ENDINGS = {"aa": ["ing", "th", "ed", "ly"], "bb": ["eaux", "tion", "é", "oi"], "cc": ["ung", "heit", "sch", "ß"], "gg": ["ος", "ία", "ων", "ές"]}


def invented(lang, seed, words):
    rng = random.Random(f"{lang}{seed}")
    letters = "αβγδεκλμνπρστ" if lang == "gg" else "abcdeghilmnoprstu"
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) + rng.choice(ENDINGS[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, invented(lang, i, 60), lang) for lang in ENDINGS for i in range(40)] + [(900, "αβγ 12", None), (901, None, "aa")]
    return language_id.fit(spark.createDataFrame(rows, "id long, text string, lang string"))


def test_new_texts_get_their_language(spark, model):
    rows = [(i, invented(lang, i, 1 + i % 30), lang) for lang in ENDINGS for i in range(1000, 1060)]
    docs = corpus(spark, rows).withColumn("language", F.lit("replaced"))
    found = language_id.label_languages(docs, model).collect()
    assert sum(r.language.lang == r.source for r in found) >= 0.97 * len(found)
    assert all(0 <= r.language.score <= 1 for r in found)


def test_parts_in_another_language_get_their_own_span(model):
    first, second = invented("bb", 1, 40), invented("cc", 2, 30)
    lang, score, spans = model.label([f"{first}. {second}!"])[0]
    assert lang == "bb" and 0.5 < score < 1 and [s[2] for s in spans] == ["bb", "cc"]
    assert abs(spans[1][0] - len(first) - 2) <= 12 and spans[1][1] == len(first) + 2 + len(second)


def test_script_decides_before_words(model):
    assert model.label(["ing ΤΙΝΓ " + "ωωωω " * 9])[0][0] == "gg"
    assert model.label(["Я не знаю"])[0][0] in ENDINGS  # a script of no language rules out none


def test_texts_without_letters_have_no_language(spark, model):
    assert [m[:2] for m in model.label([None, "", "12 + 3", "́"])] == [("und", 0.0)] * 4
    assert language_id.fit(corpus(spark, []).select(F.col("doc_id").alias("id"), "text", "lang")).label(["abc"])[0][0] == "und"
    assert language_id.label_languages(corpus(spark, []), model).count() == 0
    assert language_id.label_languages(corpus(spark, odd_rows()), model).count() == len(odd_rows())


def moved(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, len(text), "plain", None, None, text)
    if h[3] % 100 < 20:
        return (doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
    return (doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_middles_move_as_in_plain_python(spark):
    texts = ["é", "漢字かな" * 5, "😀x😀\n", "a<P>b", "<<P", "S>", "\0" * 9, "abcdefgh", "ß" * 8, "<S", "x́"]
    rows = odd_rows() + [(100 + i, texts[i % len(texts)], "a") for i in range(400)] + [(None, "no id", None)]
    made = fill_in_middle.fill_in_middle(corpus(spark, rows)).withColumn(
        "back", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    found = [(r.doc.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made]
    assert sorted(found, key=repr) == sorted((moved(i, t) for i, t, _ in rows), key=repr)
    assert all(r.back == (r.doc.text or "") for r in made)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(corpus(spark, [])).count() == 0


def test_jobs_return_one_row_for_each_document(spark, tmp_path):
    rows = [(i, invented(lang, i, 30), lang) for k, lang in enumerate(ENDINGS) for i in range(100 * k, 100 * k + 60)]
    docs = spark.createDataFrame([(i, t, lang) for i, t, lang in rows] + [(999, None, None)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labelled = queries.identify_languages(spark, str(tmp_path)).collect()
    right = {i: lang for i, _, lang in rows}
    held_out = [r for r in labelled if r.held_out and r.doc_id in right]
    assert len(labelled) == len(rows) + 1 and len(held_out) > 30
    assert sum(right[r.doc_id] == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    cut = queries.move_middles(spark, str(tmp_path)).collect()
    texts = {i: t for i, t, _ in rows} | {999: ""}
    assert len(cut) == len(texts)
    for r in cut:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(moved(r.doc_id, texts[r.doc_id])[5].encode()).hexdigest()
