"""Quality rules, boilerplate lines and source mixing against plain Python on small corpora."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcast.llm import host_rules, line_spread, mixing
from tests.llm.corpus import corpus, odd_rows, prose


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(k, k + 8))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_plain_python(spark):
    repeated = prose(1, 30) + " " + prose(2, 9) + " " + prose(1, 30) + "\nx\nx\nx"
    rows = odd_rows() + [(20, repeated, "d"), (21, "la " * 50, "d")]
    found = host_rules.document_metrics(corpus(spark, rows)).select("doc.doc_id", *host_rules.METRICS).collect()
    assert sorted(map(tuple, found)) == sorted((i, *expected_counts(t)) for i, t, _ in rows)


def test_a_soft_rule_counts_only_on_hosts_that_fail_it_habitually(spark):
    bad = prose(3, 40).replace(" ", " ### ")
    rows = [(i, bad, "symbols.example") for i in range(30)] + [(i, prose(i, 40), "good.example") for i in range(30, 90)]
    rows += [(90, bad, "good.example"), (91, prose(91, 40), "symbols.example")]
    kept = {r.doc_id for r in host_rules.keep_good_documents(corpus(spark, rows)).collect()}
    assert kept == set(range(30, 92))


def test_few_failures_do_not_condemn_a_small_host(spark):
    alpha, beta = host_rules._beta_prior(10_000, 100, 200, 10.0)
    assert (1 + alpha) / (1 + alpha + beta) < host_rules.HOST_FAILURE_RATE < (900 + alpha) / (1000 + alpha + beta)


def test_lines_of_many_sites_go_and_copies_stay_whole(spark):
    notice = "We use cookies on this site."
    rows = [(i, f"{prose(i, 30)}\n {notice}\n{prose(i + 100, 30)}", f"s{i}") for i in range(12)]
    rows += [(50 + i, prose(999, 40), f"s{i}") for i in range(12)] + [(70 + i, f"rare line\n{prose(i + 70, 40)}", f"s{i}")
                                                                     for i in range(9)] + odd_rows()
    docs = corpus(spark, [(i + 1000 * (n >= 33), t, s) for n, (i, t, s) in enumerate(rows)])
    before = {r.doc_id: r.text for r in docs.collect()}
    cleaned = line_spread.drop_boilerplate(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    for r in cleaned.collect():
        expected = before[r.doc_id].replace(f"\n {notice}", "") if r.doc_id < 12 else before[r.doc_id]
        assert r.text == expected
        assert r.n_chars == (None if expected is None else len(expected))


def test_only_copies_keep_lines_of_many_sites(spark):
    notice, menu, article = prose(900, 30).replace("\n", " "), "Home, news and contact", prose(901, 240)
    own = {i: f"own words {i}" for i in range(12)}
    rows = [(i, f"{notice}\n{own[i]}", f"s{i}") for i in own]
    rows += [(20 + i, f"{article}\nedited by {i}", f"s{i}") for i in own]
    rows += [(40 + i, f"{menu}\n{prose(i + 40, 60)}", f"s{i}") for i in own] + [(60, menu, "s1"), (61, notice, "s1"), (62, notice, "s2")]
    cleaned = {r.doc_id: r.text for r in line_spread.drop_boilerplate(corpus(spark, rows)).collect()}
    assert {i: cleaned[i] for i in own} == own
    assert cleaned[60] == "" and cleaned[61] == cleaned[62] == notice
    assert all(cleaned[20 + i] == f"{article}\nedited by {i}" for i in own)


def test_large_groups_of_near_copies_stay_whole_at_few_comparisons(spark):
    article = prose(902, 400).split("\n")
    rng = random.Random(8)
    rows = []
    for i in range(400):  # each copy changes up to one line in ten
        lines = list(article)
        for k in rng.sample(range(len(lines)), rng.randint(0, len(lines) // 10)):
            lines[k] = f"changed {i} {k}"
        rows.append((i, "\n".join(lines), f"s{i % 40}"))
    docs = corpus(spark, rows)
    assert {r.doc_id: r.text for r in line_spread.drop_boilerplate(docs).collect()} == {i: t for i, t, _ in rows}
    lines = docs.select(F.col("doc_id").alias("key"), F.size(F.split("text", "\n")).alias("n_lines"),
                        F.explode(F.split("text", "\n")).alias("text")).select("key", "n_lines", line_spread.line_hash(F.col("text")).alias("line"))
    assert line_spread.likely_copies(lines, lines).count() <= 2 * len(rows) * (len(article) // 10 + 1)


def test_mix_reaches_targets_with_capped_copies(spark):
    rows = odd_rows() + [(100 + i, prose(i, 20 + i % 90), "abcdef"[i % 6]) for i in range(600)]
    sized = corpus(spark, rows).select(F.col("doc_id").alias("id"), mixing.source_key(F.col("source")).alias("key"),
                                       mixing.word_count(F.col("text")).alias("size"))
    runs = [mixing.mix_sizes(sized, [3.0, 1.0, 2.0], 1.5).collect() for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])
    total, taken = sum(r["size"] for r in runs[0]), Counter()
    for r in runs[0]:
        assert r.copies in (0, 1, 2)
        taken[r.key] += r.copies * r["size"]
    targets = {r.key: (r.target, r.source_size) for r in runs[0]}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for key, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(taken[key] - target) <= 1 + 0.02 * target


def test_tilts_solve_uneven_base_weights(spark):
    docs = spark.createDataFrame([(i, "0a", 10, 0.1 + i / 50) for i in range(50)], "id long, key string, size long, weight double")
    targets = spark.createDataFrame([("0a", 500, 800.0)], "key string, source_size long, target double")
    rates = [r.rate for r in mixing.mix_copies(docs, targets).collect()]
    assert sum(10 * r for r in rates) == pytest.approx(800, rel=1e-6) and max(rates) <= 2


def test_longer_documents_are_taken_more_often(spark, monkeypatch):
    sized = spark.createDataFrame([(i, "0a", 2 ** (i % 12)) for i in range(1200)], "id long, key string, size long")
    copies = {r["size"]: r.n for r in mixing.mix_sizes(sized, [1.0], 1.9).groupBy("size").agg(F.sum("copies").alias("n")).collect()}
    assert copies[2048] == 200 > copies[512] > copies[32] > copies[2]
    monkeypatch.setattr(mixing, "MAX_STEPS", 2)  # the cap makes the condition curved, so this is too few
    with pytest.raises(RuntimeError, match="did not reach"):
        mixing.mix_sizes(sized, [1.0], 1.9)


def test_empty_tables(spark):
    docs = corpus(spark, [])
    for result in (host_rules.keep_good_documents(docs), line_spread.drop_boilerplate(docs),
                   mixing.mix_documents(docs, [1.0], 1.5)):
        assert result.columns == docs.columns and result.count() == 0
