"""Finding known licence notices in documents.

Documents are cut into overlapping windows about as long as a template. Windows
and templates get MinHash values of their word shingles; each value is a band of
its own, so a window that holds a notice shares at least one of ``BANDS`` bands
with its template with a probability above 0.9999. For the pairs found this way
the share of the template's shingles in the window is computed exactly.

A MinHash value can only be shared through a shared shingle, so windows without
any shingle of a template need no MinHash; leaving them out changes nothing.

Null and blank texts and templates match nothing. A template of fewer words than a
shingle has one shingle, of all its words; documents get shingles of that length too,
so it is found wherever its words stand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm.license_notices import NOTICES
from panelcast.llm.text import plain_words, window_hashes
from panelcast.operators.joins import lookup_join
from panelcast.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Bands of one MinHash value. A window is up to 1.25 times as long as its template (twice for a
#: single shingle), so its similarity is at least 0.4 and all bands differ with probability 0.6^20 < 0.0001.
BANDS = 20


def notice_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(NOTICES.items()), "license string, notice string")


def _minhash_bands(shingles):
    """One value per band: the least hash of the shingles under the band's own hash function."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))).alias("value")))


def scan_licenses(docs: DataFrame, templates: DataFrame, id_column: str = "doc_id", text: str = "text",
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Per document and licence found: id, license, the best containment and the word it starts near."""
    words = materialize(templates.select("license", plain_words(F.col("notice")).alias("words")).filter(F.size("words") > 0)
                        .withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS))))
    lengths = [r["length"] for r in words.select("length").distinct().collect()]  # five at most
    named = docs.select(F.col(id_column).alias("id"), plain_words(F.col(text)).alias("words"))
    found = [_scan(named, words.filter(F.col("length") == n), n) for n in sorted(lengths) or [SHINGLE_WORDS]]
    return (reduce(DataFrame.union, found).filter(F.col("containment") >= min_containment)
            .groupBy("id", "license").agg(F.max("containment").alias("containment"),
                                          F.max_by("start", F.struct("containment", -F.col("start"))).alias("start"))
            .withColumnRenamed("id", id_column))


def _scan(docs: DataFrame, templates: DataFrame, length: int) -> DataFrame:
    """Windows of ``docs`` (id, words) that meet ``templates`` (license, words): id, license, start, containment."""
    known = materialize(
        templates.select("license", F.array_distinct(window_hashes(F.col("words"), length)).alias("template"))
        .withColumn("width", F.size("template"))
        .withColumn("stride", F.greatest(F.floor(F.col("width") / 4), F.lit(1)).cast("int")))
    shingles = known.select(F.explode("template").alias("shingle"), "width", "stride").distinct()

    hashed = docs.select("id", window_hashes(F.col("words"), length).alias("all"))
    tokens = hashed.select("id", "all", F.posexplode("all").alias("position", "shingle"))
    hits = lookup_join(tokens, shingles, ["shingle"], "inner", derived=True)
    # Windows start every stride and hold width + stride shingles; these hold the position.
    last = F.floor(F.col("position") / F.col("stride"))
    first = F.greatest(F.ceil((F.col("position") - F.col("width") - F.col("stride") + 1) / F.col("stride")), F.lit(0))
    windows = (hits.select("id", "width", F.explode(F.sequence(first, last)).alias("window"), "all", "stride")
               .select("id", "width", (F.col("window") * F.col("stride")).cast("int").alias("start"),
                       F.slice("all", (F.col("window") * F.col("stride")).cast("int") + 1,
                               F.col("width") + F.col("stride")).alias("shingles")).distinct())
    banded = windows.withColumn("_band", F.explode(_minhash_bands(F.col("shingles")))).select("*", "_band.*").drop("_band")
    bands = (known.withColumn("_band", F.explode(_minhash_bands(F.col("template"))))
             .select("license", "template", "width", "_band.*"))
    pairs = lookup_join(banded, bands, ["width", "band", "value"], "inner", derived=True)
    contained = F.size(F.array_intersect("template", "shingles")) / F.col("width")
    return pairs.select("id", "license", "start", contained.alias("containment"))
