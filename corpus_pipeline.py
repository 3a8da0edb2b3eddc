"""From raw documents to a training mix: quality rules, line and document deduplication,
benchmark decontamination and source mixing.

Each stage reads the documents that the one before it kept. Every stage's result
is written as a table of its own and read back, so a stage that fails or loses
executors starts again from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import host_rules, line_spread, mixing, phrase_index, queries, simhash
from panelcast.llm.text import read_corpus_table
from panelcast.session import new_run_dir
from panelcast.sources.snapshots import read_parquet, write_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return host_rules.keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_spread.drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_SHINGLE, queries.SIMHASH_BITS)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return phrase_index.drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_documents(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table of ``data_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = read_parquet(spark, write_parquet(stage(spark, docs, data_dir), f"{folder}/{number}"))
    return docs
