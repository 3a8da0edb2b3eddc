"""Corpus jobs with fixed parameters: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm import (
    fill_in_middle, host_rules, language_id, license_scan, line_spread, masked_lm, mixing,
    phrase_index, quality_classifier, repeated_bytes, simhash)
from panelcast.llm.text import document_key, plain_words, read_corpus_table
from panelcast.session import materialize

#: Sources weigh these in turn and share this many times the corpus's words.
MIX_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5
#: The quality score from which a document counts as good.
GOOD_SCORE = 0.3
#: Words of a shingle and differing bits of linked fingerprints.
SIMHASH_SHINGLE, SIMHASH_BITS = 3, 2


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule counts, whether it fails by itself, and the verdict with its host."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    metrics = host_rules.document_metrics(docs)
    metrics = materialize(metrics.withColumn("doc", F.struct("doc.doc_id", "doc.source")))
    judged = host_rules.apply_verdicts(metrics, host_rules.host_verdicts(metrics))
    return judged.select("doc.doc_id", *host_rules.METRICS, "base_failed", "kept")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = materialize(docs.select("doc_id", mixing.source_key(F.col("source")).alias("key"),
                                    mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sizes(sized.withColumnRenamed("doc_id", "id"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    prints = materialize(simhash.fingerprints(docs, SIMHASH_SHINGLE, keep=["id"]))
    grouped = simhash.near_duplicate_groups(prints, SIMHASH_BITS)
    return grouped.select(F.col("id").alias("doc_id"),
                          F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of how many items."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", document_key(F.col("doc_id"), F.col("text")).alias("key"))
    hits, items = phrase_index.find_phrases(docs.select("key", "text"), read_corpus_table(spark, data_dir, "benchmark"))
    ids = items.groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    found = hits.join(ids, "key", "left")
    n_words = F.size(plain_words(F.col("text"))).cast("long").alias("n_words")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return docs.select("doc_id", "key", n_words).join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        F.coalesce("near_items", F.lit(0)).alias("near_items"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that many sites share."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_spread.remove_boilerplate(docs).select("doc.doc_id", "n_lines", "n_removed", F.col("cleaned").alias("text"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that documents carry."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs, license_scan.notice_templates(spark))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model of the labels that are not held out."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_corpus_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label")).filter(~held_out)
    scored = quality_classifier.score_documents(docs, quality_classifier.fit(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a masked language model of the whole corpus finds each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return masked_lm.score_documents(docs, *masked_lm.train(docs)).drop("text")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere byte by byte, and a digest of what remains."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return repeated_bytes.remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model of the labelled documents that are not held out."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text", "lang")
    model = language_id.fit(docs.filter(~held_out))
    return language_id.label_languages(docs.select("id", "text"), model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        F.size("language.spans").alias("n_spans"))


def move_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as fill-in-the-middle text: where it is cut, with digests of the result and of the way back."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = [F.sha2(text.cast("binary"), 256).alias(name) for name, text in (
        ("output_sha256", F.col("output")), ("restored_sha256", fill_in_middle.restore(F.col("output"), F.col("form"))))]
    return fill_in_middle.fill_in_middle(docs).select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
