"""Removal of boilerplate lines that many sites share.

How many sites show a line is estimated with a HyperLogLog sketch of its sites,
kept per line hash and merged by aggregation. Lines whose estimate is close to
the threshold get an exact distinct count. Lines at or above it are boilerplate.

A document most of whose text would go may be a copy: nearly all of its lines together are in
another document too. A copy stays whole, for near-duplicate removal to judge; otherwise every
copy of a widely copied text would vanish. All other documents lose their boilerplate, however
much of them that is. To tell, a document is compared with two holders of each of its rarest
lines: all copies of a text have most of these in common, so any two of them will do, and the
comparisons grow with the documents, not with the square of a group of copies.

Lines are compared without surrounding white space; blank lines are never
boilerplate. Null texts stay null. Documents without a site count as one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.llm.text import WHITE_SPACE, document_key, text_of
from panelcast.operators.joins import lookup_join
from panelcast.session import materialize

MIN_SITES = 10
#: log2 of a sketch's registers; its relative standard error is about 1.04 / sqrt(registers).
SKETCH_BITS = 12
#: Share of the characters in a document's distinct lines above which it stays whole if it is a copy.
MAX_REMOVED = 0.5
#: A copy may change one in so many lines of the original.
LINES_PER_CHANGE = 10


def line_hash(line: Column) -> Column:
    """A hash of the line without surrounding white space; null for a blank one."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``line`` hashes of ``lines`` (line, site) that at least ``min_sites`` sites show, with ``sites``."""
    sketched = materialize(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"))
        .filter(F.col("sites") >= min_sites - _margin(min_sites, sketch_bits)))
    unsure = F.abs(F.col("sites") - min_sites) <= _margin(min_sites, sketch_bits)
    exact = (lookup_join(lines, sketched.filter(unsure).select("line"), ["line"], "left_semi")
             .distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites")))
    return sketched.filter(~unsure).unionByName(exact).filter(F.col("sites") >= min_sites)


def _margin(min_sites: int, sketch_bits: int) -> float:
    """Four standard errors of an estimate near the threshold, one site at least."""
    return max(1.0, 4 * 1.04 / 2 ** (sketch_bits / 2) * min_sites)


def likely_copies(own: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs (key, other) of documents in ``own`` and the holders of their rarest lines with the smallest and largest key.

    Both tables have the distinct lines (key, line, n_lines) of documents. One line more than a
    copy may have changed is looked up, so at least one of them is in the original.
    """
    wanted = own.select("line").distinct()
    holders = (lookup_join(lines, wanted, ["line"], "left_semi", derived=True).groupBy("line")
               .agg(F.count(F.lit(1)).alias("holders"), F.min("key").alias("low"), F.max("key").alias("high"))
               .filter("holders > 1"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("holders", "line"))
    rarest = (lookup_join(own, holders, ["line"], "inner", derived=True).withColumn("rank", rank)
              .filter(F.col("rank") <= F.floor(F.col("n_lines") / LINES_PER_CHANGE) + 1))
    return rarest.select("key", F.explode(F.array("low", "high")).alias("other")).filter("key != other").distinct()


def copied_documents(own: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``key`` of documents in ``own`` that have nearly all lines in common with another one in ``lines``.

    Either of two copies may have changed lines of its own.
    """
    pairs = materialize(likely_copies(own, lines))
    others = lookup_join(lines, pairs.select(F.col("other").alias("key")).distinct(), ["key"], "left_semi", derived=True)
    common = lookup_join(pairs.join(own, "key"), others.select(F.col("key").alias("other"), "line"),
                         ["other", "line"], "left_semi", derived=True)
    changed = 2 * F.floor(F.col("n_lines") / LINES_PER_CHANGE)
    return (common.groupBy("key", "other", "n_lines").agg(F.count(F.lit(1)).alias("common"))
            .filter(F.col("common") >= F.col("n_lines") - changed).select("key").distinct())


def remove_boilerplate(docs: DataFrame, id_column: str = "doc_id", text: str = "text", site: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` as struct column ``doc``, with n_lines, n_removed and the remaining text ``cleaned``."""
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        document_key(F.col(id_column), F.col(text)).alias("key"))
    body, place = F.col("doc")[text], F.col("doc")[site].cast("string")
    measured = F.array_distinct(F.transform(F.split(text_of(body), "\n"), lambda line: F.struct(
        line_hash(line).alias("line"), F.char_length(F.btrim(line, F.lit(WHITE_SPACE))).alias("size"))))
    lines = named.select("key", F.xxhash64(F.coalesce(F.concat(F.lit("="), place), F.lit("none"))).alias("site"),
                         F.filter(measured, lambda line: line["line"].isNotNull()).alias("lines"))
    own_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["size"])
    lines = materialize(lines.select("key", "site", F.size("lines").alias("n_lines"), own_chars.alias("chars"), F.inline("lines")))
    flagged = lookup_join(lines, boilerplate_lines(lines.select("line", "site"), min_sites).select("line"),
                          ["line"], "left_semi", derived=True)
    # Rows that repeat a document have the same key, lines and sizes, and perhaps several sites.
    per_document = materialize(flagged.select("key", "line", "size", "chars").distinct().groupBy("key", "chars").agg(
        F.collect_list("line").alias("shared"), F.sum("size").alias("shared_chars")))
    suspects = per_document.filter(F.col("shared_chars") > MAX_REMOVED * F.col("chars")).select("key")
    # A document of one line is a copy only of documents that have no other line.
    alone = F.when(F.col("n_lines") == 1, F.xxhash64("line")).otherwise(F.col("line"))
    document_lines = lines.select("key", alone.alias("line"), "n_lines").distinct()
    copies = copied_documents(materialize(lookup_join(document_lines, suspects, ["key"], "left_semi", derived=True)),
                              document_lines)
    cleaning = lookup_join(per_document.select("key", "shared"), copies, ["key"], "left_anti", derived=True)
    kept = F.filter(F.split(body, "\n"), lambda line: ~F.coalesce(
        F.array_contains(F.col("shared"), line_hash(line)), F.lit(False)))
    return (named.join(cleaning, "key", "left")
            .withColumn("cleaned", F.when(F.col("shared").isNull(), body).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_lines", F.size(F.split(text_of(body), "\n")))
            .withColumn("n_removed", F.when(F.col("shared").isNull(), 0).otherwise(F.size(F.split(body, "\n")) - F.size(kept)))
            .select("doc", "n_lines", "n_removed", "cleaned"))


def drop_boilerplate(docs: DataFrame, text: str = "text", chars: str = "n_chars", **options) -> DataFrame:
    """``docs`` with cleaned texts (and their length in ``chars``, where there is such a column)."""
    changed = {text: F.col("cleaned"), chars: F.when(F.col("doc")[text].isNotNull(), F.char_length("cleaned"))
               if chars in docs.columns else None}
    return remove_boilerplate(docs, text=text, **options).select(*[
        (F.when(F.col("n_removed") > 0, changed[c].cast(kind)).otherwise(F.col("doc")[c]) if c in changed
         else F.col("doc")[c]).alias(c) for c, kind in docs.dtypes])
