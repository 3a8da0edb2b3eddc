"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate: how often the mix takes it on average. Among all
rates that give every source its target number of words, entropy balancing
picks those closest (in word-weighted relative entropy) to the documents' base
weights, which grow with a document's length, as long texts teach more context. Its solution tilts the base weights exponentially,
``rate = min(cap, weight * exp(tilt of the source))``, and the tilts minimise a
convex dual function. Newton steps find them; every step is one aggregation, and
the tilts stay in a table, so neither documents nor sources meet on the driver.

Rates are then rounded to whole copies. Every document gets the whole part of
its rate. For the words that a source still lacks, documents are drawn by the
fractions of their rates, in a pseudo-random order that depends only on the data,
and then documents whose size fits what is left. So reruns agree.

Null or blank texts have size 0 and are never copied beyond the whole part of
their rate. Documents without a source form a source of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.llm.text import WHITE_SPACE, document_key, text_of
from panelcast.operators.joins import lookup_join
from panelcast.operators.ranking import global_row_number
from panelcast.session import materialize

MAX_COPIES = 2
TOLERANCE = 1e-9
MAX_STEPS = 100


def word_count(text: Column) -> Column:
    return F.regexp_count(text_of(text), F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def source_key(source: Column) -> Column:
    """The source as a join key; documents without one share a key that sorts last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def base_weight(size: Column) -> Column:
    """A document's weight before balancing: one more for each doubling of its words.

    So there are at most 64 weights, and balancing works on their totals instead of on documents.
    """
    return F.length(F.bin(size)).cast("double")


def share_targets(sizes: DataFrame, weights: list[float], share: float, cap: float = MAX_COPIES) -> DataFrame:
    """``sizes`` (key, source_size) with ``target``, the words that the mix takes of each source.

    The sources, in order of their key, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``cap`` times its source's size:
    what is above goes to the other sources by weight until none is above.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_turn") - 1) % len(weights) + 1)
    ranked = materialize(global_row_number(sizes, [F.col("key")], "_turn").withColumn("_weight", turn).drop("_turn"))
    most = cap * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:  # the level only rises, and each pass caps at least one more source
        full = F.col("_weight") * level >= most
        left, weight = ranked.agg(share * total - F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
                                  F.sum(F.when(~full, F.col("_weight")))).first()
        if not weight or left / weight <= level * (1 + 1e-12):
            break
        level = left / weight
    return ranked.withColumn("target", F.least(most.cast("double"), F.col("_weight") * level)).drop("_weight")


def balanced_tilts(docs: DataFrame, targets: DataFrame, cap: float = MAX_COPIES) -> DataFrame:
    """``targets`` (key, source_size, target) with ``tilt``, for ``docs`` (key, size, weight).

    At the dual's minimum the tilted words of each source equal its target. Newton
    steps solve that condition in logarithms, where it is concave: from a start at
    which no rate reaches the cap they approach the solution without passing it,
    and where no rate is capped the first step is exact. A source whose target is
    all that the cap allows gets an infinite tilt.
    """
    groups = materialize(docs.groupBy("key", "weight").agg(F.sum("size").alias("size")))
    start = groups.groupBy("key").agg(F.negative(F.log(F.max("weight"))).alias("tilt"))
    reachable = F.col("target") < cap * F.col("source_size") * (1 - 1e-9)
    tilts = (targets.join(start, "key", "left")
             .withColumn("tilt", F.when(reachable, F.col("tilt")).otherwise(F.lit(float("inf")))))
    for _ in range(MAX_STEPS):
        tilts = materialize(tilts)
        free = tilts.filter((F.col("tilt") < float("inf")) & (F.col("target") > 0))
        tilted = F.col("weight") * F.exp("tilt")
        words = F.sum(F.col("size") * F.least(tilted, F.lit(float(cap))))
        slope = F.sum(F.col("size") * F.when(tilted < cap, tilted).otherwise(0.0))
        steps = materialize(groups.join(free, "key").groupBy("key").agg(
            (F.log(F.first("target") / words) * words / slope).alias("_step")))
        if (steps.agg(F.max(F.abs("_step"))).first()[0] or 0.0) <= TOLERANCE:
            return tilts
        tilts = (tilts.join(steps, "key", "left")
                 .withColumn("tilt", F.col("tilt") + F.coalesce("_step", F.lit(0.0))).drop("_step"))
    raise RuntimeError(f"the mix did not reach its targets within {MAX_STEPS} steps")


def mix_copies(docs: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """``docs`` (id, key, size, weight; others are kept) with source_size, target, rate and ``copies``."""
    tilts = balanced_tilts(docs, targets, cap)
    tilted = F.when(F.col("target") > 0, F.col("weight") * F.exp("tilt")).otherwise(0.0)
    draw = (F.pmod(F.xxhash64("id", "size", F.lit("draw")), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    rated = (lookup_join(docs, tilts, ["key"])
             .withColumn("rate", F.least(F.lit(float(cap)), tilted)).drop("tilt")
             .withColumn("copies", F.floor(F.col("rate") + 1e-9)))
    fraction = F.col("rate") - F.col("copies")
    drawn = _add_copies(rated, fraction > 1e-9, draw / fraction, 1)
    # Where a long document ended the draw too early, others of fitting size supply the rest.
    return _add_copies(drawn, (F.col("copies") < cap) & (F.col("size") < 2 * F.col("_missing")), draw, 2)


def _add_copies(docs: DataFrame, room: Column, order: Column, reach: int) -> DataFrame:
    """One more copy of documents with ``room`` for it, in ``order``, until their source has its target's words.

    Of the others, the document that best fills the gap then left is added, if it is
    shorter than ``reach`` gaps. ``room`` may refer to the words ``_missing`` at the start.
    """
    docs = materialize(docs)
    missing = docs.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("_missing"))
    docs = lookup_join(docs, missing, ["key"], derived=True)
    open_ = room & (F.col("size") > 0)
    placed = materialize(_words_before(docs.filter(open_).withColumn("_order", order))
                         .withColumn("_taken", F.col("_before") + F.col("size") <= F.col("_missing")))
    gaps = placed.groupBy("key").agg(
        (F.first("_missing") - F.sum(F.when(F.col("_taken"), F.col("size")).otherwise(0))).alias("_gap"))
    off = F.abs(F.col("size") - F.col("_gap"))
    last = (lookup_join(placed.filter(~F.col("_taken")), gaps, ["key"], "inner", derived=True)
            .filter(F.col("size") < reach * F.col("_gap"))
            .groupBy("key").agg(F.min(F.struct(off.alias("off"), "id", "size", "_place")).alias("_last")))
    chosen = F.col("_taken") | F.coalesce(F.col("_last")["_place"] == F.col("_place"), F.lit(False))
    added = (lookup_join(placed, last, ["key"], derived=True)
             .withColumn("copies", F.col("copies") + chosen.cast("int"))
             .drop("_order", "_before", "_place", "_taken", "_last"))
    return docs.filter(~open_).unionByName(added).drop("_missing")


def _words_before(docs: DataFrame) -> DataFrame:
    """Adds ``_before``, the words earlier in the source's order, and ``_place``, a unique position.

    Range partitions hold a stretch of the order each, so a large source is spread
    over many; only the partitions' sums are added up over a whole source.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(docs.repartitionByRange(parts, "key", "_order", "id", "size")
                         .withColumn("_range", F.spark_partition_id())
                         .withColumn("_place", F.monotonically_increasing_id()))
    sums = ranged.groupBy("key", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("key", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy("key", "_range").orderBy("_order", "id", "size", "_place")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (lookup_join(ranged, offsets, ["key", "_range"], derived=True)
            .withColumn("_before", F.col("_offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .drop("_range", "_offset"))


def mix_sizes(sized: DataFrame, weights: list[float], share: float, cap: int = MAX_COPIES) -> DataFrame:
    """The mix of documents given by id, key (their source) and size."""
    sizes = materialize(sized.groupBy("key").agg(F.sum("size").alias("source_size")))
    return mix_copies(sized.withColumn("weight", base_weight(F.col("size"))), share_targets(sizes, weights, share, cap), cap)


def mix_documents(docs: DataFrame, weights: list[float], share: float, cap: int = MAX_COPIES,
                  id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each of ``docs`` as often as the mix takes it, with the columns it came with."""
    names = document_key(F.col(id_column), F.col(text)).alias("id")
    sized = materialize(docs.select(names, source_key(F.col(source)).alias("key"),
                                    word_count(F.col(text)).alias("size")))
    # Repeated rows have one name and so get the same number of copies.
    copies = mix_sizes(sized, weights, share, cap).groupBy("id").agg(F.max("copies").alias("copies"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), names)
    taken = lookup_join(packed, copies.filter("copies > 0"), ["id"], "inner", derived=True)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
