"""Benchmark decontamination with a positional inverted index.

A benchmark item matches where any phrase of ``PHRASE_WORDS`` consecutive words
of it occurs. The terms of each phrase that are rarest in the corpus are its
anchors, and the corpus is indexed by position for these terms. A posting less
its term's place in the item is the shift at which the item would lie in the
document. Where adjusted postings of several anchors meet, the words of item and
document are compared: in an exact match a phrase has its words in order, in a
near match all of them lie within ``SLOP`` words of their place.

Null and blank texts have no words and no matches. Items shorter than a phrase
are one phrase; items without words are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.llm.text import document_key, plain_words
from panelcast.operators.joins import lookup_join
from panelcast.session import materialize

PHRASE_WORDS = 10
ANCHORS = 2
SLOP = 5


def distinct_items(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item`` (as text) and its ``words``, with ``piece``, which items of the same words share."""
    words = items.select(F.col(item).cast("string").alias("item"), plain_words(F.col(text)).alias("words"))
    return (words.filter(F.size("words") > 0)
            .withColumn("piece", F.xxhash64(F.array_join("words", " "))).distinct())


def item_anchors(docs: DataFrame, pieces: DataFrame, text: str = "text") -> DataFrame:
    """(piece, place, term) of the ``ANCHORS`` rarest terms of every phrase in ``pieces`` (piece, words)."""
    terms = materialize(pieces.select("piece", F.posexplode("words").alias("place", "term")))
    tokens = docs.select(F.explode(plain_words(F.col(text))).alias("term"))
    counts = lookup_join(tokens, terms.select("term").distinct(), ["term"], "inner", derived=True)
    counts = counts.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    size = Window.partitionBy("piece")
    last_start = F.greatest(F.max("place").over(size) - (PHRASE_WORDS - 1), F.lit(0))
    starts = F.sequence(F.greatest(F.col("place") - (PHRASE_WORDS - 1), F.lit(0)), F.least("place", "last_start"))
    rarest = Window.partitionBy("piece", "start").orderBy(F.coalesce("count", F.lit(0)), "place")
    return (terms.withColumn("last_start", last_start).join(counts, "term", "left")
            .withColumn("start", F.explode(starts)).withColumn("rank", F.row_number().over(rarest))
            .filter(F.col("rank") <= ANCHORS).select("piece", "place", "term").distinct())


def index_terms(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """The stored postings (term, key, position) of ``terms`` over whole texts."""
    tokens = docs.select("key", F.posexplode(plain_words(F.col(text))).alias("position", "term"))
    return materialize(lookup_join(tokens, terms, ["term"], "inner", derived=True))


def meeting_shifts(postings: DataFrame, anchors: DataFrame, single: DataFrame) -> DataFrame:
    """(key, piece, shift) where postings of ``ANCHORS`` places of a piece meet; one for ``single``-word pieces.

    Shifts are dealt into overlapping cells, so shifts up to ``SLOP`` apart share one.
    """
    shifts = lookup_join(postings, anchors, ["term"], "inner").select(
        "key", "piece", "place", (F.col("position") - F.col("place")).alias("shift"))
    cell = F.floor(F.col("shift") / SLOP)
    met = (shifts.withColumn("cell", F.explode(F.array(cell, cell - 1)))
           .groupBy("key", "piece", "cell")
           .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("shift").alias("shifts"))
           .filter("first < last").select("key", "piece", F.explode("shifts").alias("shift")))
    return met.union(lookup_join(shifts, single, ["piece"], "left_semi").select("key", "piece", "shift")).distinct()


def covered_words(stretches: Column) -> Column:
    """How many words the stretches (start, length) cover, overlaps once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        F.sort_array(stretches), start,
        lambda acc, p: F.struct(
            F.greatest(acc["end"], p["start"] + p["length"]).alias("end"),
            (acc["words"] + F.greatest(F.lit(0), p["start"] + p["length"] - F.greatest(p["start"], acc["end"])))
            .alias("words")),
        lambda acc: acc["words"])


def _phrase_starts(item: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(item) - PHRASE_WORDS, F.lit(0)))


def _exact_phrases(words: Column, item: Column, shift: Column) -> Column:
    """Stretches of the document's ``words`` that equal a phrase of ``item`` laid at ``shift``."""
    length = F.least(F.size(item), F.lit(PHRASE_WORDS))
    same = F.filter(_phrase_starts(item), lambda i: (shift + i >= 0) & (
        F.slice(words, F.greatest(shift + i, F.lit(0)) + 1, length) == F.slice(item, i + 1, length)))
    return F.transform(same, lambda i: F.struct((shift + i).alias("start"), length.alias("length")))


def _has_near_phrase(words: Column, item: Column, shift: Column) -> Column:
    length = F.least(F.size(item), F.lit(PHRASE_WORDS))
    return F.exists(_phrase_starts(item), lambda i: F.size(F.array_except(
        F.slice(item, i + 1, length),
        F.slice(words, F.greatest(shift + i - SLOP, F.lit(0)) + 1, length + 2 * SLOP))) == 0)


def find_phrases(docs: DataFrame, items: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Matches of ``items`` in ``docs`` (key, text): per key, and per key and item.

    The first table has key, n_hit (words inside exact matches) and near_items
    (different item texts with an exact or near match), the second key and item
    of exact matches.
    """
    named = materialize(distinct_items(items))
    pieces = named.select("piece", "words").dropDuplicates(["piece"])
    anchors = materialize(item_anchors(docs, pieces, text))
    postings = index_terms(docs, anchors.select("term").distinct(), text)
    single = pieces.filter(F.size("words") == 1).select("piece")
    shifts = meeting_shifts(postings, anchors, single).join(pieces.withColumnRenamed("words", "item"), "piece")
    laid = materialize(shifts.groupBy("key").agg(F.collect_list(F.struct("piece", "shift", "item")).alias("laid")))
    words = F.col("words")
    compared = F.transform("laid", lambda x: F.struct(
        x["piece"].alias("piece"), _exact_phrases(words, x["item"], x["shift"]).alias("exact"),
        _has_near_phrase(words, x["item"], x["shift"]).alias("near")))

    def pieces_of(which) -> Column:
        return F.array_distinct(F.transform(F.filter("compared", which), lambda x: x["piece"]))

    checked = materialize(
        docs.join(laid, "key").select("key", plain_words(F.col(text)).alias("words"), "laid")
        .select("key", compared.alias("compared"))
        .select("key", covered_words(F.flatten(F.transform("compared", lambda x: x["exact"]))).cast("long").alias("n_hit"),
                F.size(pieces_of(lambda x: x["near"])).cast("long").alias("near_items"),
                pieces_of(lambda x: F.size(x["exact"]) > 0).alias("pieces"))
        .dropDuplicates(["key"]))
    held = checked.select("key", F.explode("pieces").alias("piece"))
    return checked.drop("pieces"), held.join(named.select("piece", "item"), "piece").select("key", "item").distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without an exact match, with the columns they came with."""
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        document_key(F.col(id_column), F.col(text)).alias("key"))
    hits, _ = find_phrases(named.select("key", F.col("doc")[text].alias("text")), items)
    return lookup_join(named, hits.filter("n_hit > 0").select("key"), ["key"], "left_anti").select("doc.*")
