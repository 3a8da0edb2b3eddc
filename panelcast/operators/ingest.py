"""Ingest of uploaded workbook rows: accept, parse, keep or quarantine.

An upload is accepted when its file name ends in ``.xlsx`` or ``.xls`` (exact
case) and its requested horizon is missing or between 1 and 26 weeks. A row of
an accepted upload is kept when it has a region and both its date and amount
parse. Every other row is quarantined with the first reason that applies, so
kept plus quarantined rows always equal the rows received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelcast.config import BROADCAST_MAX_ROWS, MAX_HORIZON
from panelcast.functions.parsing import parse_sale_date, parse_total
from panelcast.operators.joins import has_at_most, lookup_join
from panelcast.session import materialize

RAW_COLUMNS = ["state", "sale_date", "total", "category", "upload_id"]
CLEAN_COLUMNS = ["state", "obs_date", "value", "upload_id"]

# Quarantine reasons, in the order they are tested.
REJECTED_UPLOAD = "rejected_upload"
MISSING_STATE = "missing_state"
BAD_DATE = "bad_date"
BAD_TOTAL = "bad_total"


def upload_acceptance(uploads: DataFrame) -> DataFrame:
    """``uploads`` plus a non-null ``accepted`` flag."""
    name_ok = F.col("file_name").endswith(".xlsx") | F.col("file_name").endswith(".xls")
    weeks_ok = F.col("weeks").isNull() | F.col("weeks").between(1, MAX_HORIZON)
    return uploads.withColumn("accepted", F.coalesce(name_ok & weeks_ok, F.lit(False)))


def sale_date_dictionary(rows: DataFrame, max_entries: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """Each distinct sale_date text parsed once, or None when there are too many.

    Date texts repeat heavily (a few forms of each calendar day), so parsing
    the distinct texts and broadcasting the result replaces a regex and a date
    parse per row with a hash lookup. The dictionary is checkpointed, and it
    is only used when its size is proven within the broadcast bound.
    """
    texts = rows.select("sale_date").filter(F.col("sale_date").isNotNull()).distinct()
    dictionary = materialize(texts.withColumn("_parsed_date", parse_sale_date(F.col("sale_date"))))
    return F.broadcast(dictionary) if has_at_most(dictionary, max_entries) else None


def _with_obs_date(df: DataFrame, dates: DataFrame | None) -> DataFrame:
    if dates is None:
        return df.withColumn("_parsed_date", parse_sale_date(F.col("sale_date")))
    return df.join(dates, "sale_date", "left")


def classify_rows(rows: DataFrame, uploads: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Every workbook row with its parsed date and amount and a drop ``reason``.

    ``reason`` is NULL for rows that are kept. Rows whose upload is unknown
    count as rows of a rejected upload. ``dates`` is an optional
    ``sale_date_dictionary``; without it each row's date is parsed in place.
    """
    accepted = upload_acceptance(uploads).select("upload_id", "accepted")
    joined = _with_obs_date(lookup_join(rows.select(*RAW_COLUMNS), accepted, ["upload_id"], "left"), dates)
    obs_date = F.col("_parsed_date")
    value = parse_total(F.col("total"))
    reason = (F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit(REJECTED_UPLOAD))
               .when(F.col("state").isNull(), F.lit(MISSING_STATE))
               .when(F.col("obs_date").isNull(), F.lit(BAD_DATE))
               .when(F.col("value").isNull(), F.lit(BAD_TOTAL)))
    return (joined
            .withColumn("obs_date", obs_date)
            .withColumn("value", value)
            .withColumn("reason", reason)
            .select(*RAW_COLUMNS, "obs_date", "value", "reason"))


def for_storage(classified: DataFrame) -> DataFrame:
    """Classified rows laid out for one write of kept and quarantined rows.

    Kept rows keep only their typed values and quarantined rows only their raw
    text (NULLs cost next to nothing in Parquet), so the stored volume stays
    close to the input's.
    """
    kept = F.col("reason").isNull()
    return classified.select(
        "state",
        *[F.when(~kept, F.col(c)).alias(c) for c in ("sale_date", "total", "category")],
        "upload_id",
        F.when(kept, F.col("obs_date")).alias("obs_date"),
        F.when(kept, F.col("value")).alias("value"),
        "reason")


def clean_observations(classified: DataFrame) -> DataFrame:
    """Kept rows as typed observations; repeats, zeros and negatives all stay."""
    return classified.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Dropped rows with their five raw columns unchanged and the reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def ingest(rows: DataFrame, uploads: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Clean observations of accepted uploads (lazy; nothing is written)."""
    return clean_observations(classify_rows(rows, uploads, dates))


def parsed_rows(rows: DataFrame, uploads: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Rows of accepted uploads that name a region, with parsed date and amount.

    A cell that does not parse is left NULL here rather than filtered: a
    filter on parsed values would make Spark evaluate every parser twice
    (once in the filter, once in the projection). Consumers that aggregate
    count only rows where both parsed, which is exactly the kept rows of
    ``ingest``; the cheap tests (accepted upload, region present) still run
    before any parsing.
    """
    accepted = upload_acceptance(uploads).filter(F.col("accepted")).select("upload_id")
    kept_uploads = lookup_join(rows.select(*RAW_COLUMNS), accepted, ["upload_id"], "left_semi")
    with_dates = _with_obs_date(kept_uploads.filter(F.col("state").isNotNull()), dates)
    return with_dates.select("state", F.col("_parsed_date").alias("obs_date"),
                             parse_total(F.col("total")).alias("value"), "upload_id")


def upload_quality(rows: DataFrame, uploads: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per upload: accepted flag and rows read, kept and dropped.

    Counts are pre-aggregated per upload before they meet the uploads table,
    so an upload holding most rows costs no more than any other.
    """
    classified = classify_rows(rows, uploads, dates)
    counts = (classified.groupBy("upload_id")
              .agg(F.count(F.lit(1)).alias("rows_read"),
                   F.count_if(F.col("reason").isNull()).alias("rows_kept")))
    return (upload_acceptance(uploads)
            .join(counts, "upload_id", "left")
            .select("upload_id", "file_name", "uploaded_at", "accepted",
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"))
            .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept")))


def sale_date_map(rows: DataFrame) -> DataFrame:
    """Each distinct raw sale_date text (NULL included) with the date it denotes."""
    return rows.select("sale_date").distinct().withColumn("obs_date", parse_sale_date(F.col("sale_date")))


def total_map(rows: DataFrame) -> DataFrame:
    """Each distinct raw total text (NULL included) with the amount it denotes."""
    return rows.select("total").distinct().withColumn("value", parse_total(F.col("total")))


def normalize_columns(raw: DataFrame, key: str = "State", date: str = "Date",
                      measures: tuple[str, ...] = ("Total", "Sales")) -> DataFrame:
    """Map a raw sheet with free-form headers onto ``state, sale_date, total``.

    Header names are compared after trimming surrounding spaces. The measure
    is the first of ``measures`` that is present (``Total`` before
    ``Sales``); other columns, such as the category, are dropped.
    """
    trimmed = {c.strip(): c for c in raw.columns}
    missing = [c for c in (key, date) if c not in trimmed]
    measure = next((m for m in measures if m in trimmed), None)
    if missing or measure is None:
        raise ValueError(f"missing columns: {missing + ([] if measure else list(measures))}")
    return raw.select(F.col(f"`{trimmed[key]}`").cast("string").alias("state"),
                      F.col(f"`{trimmed[date]}`").cast("string").alias("sale_date"),
                      F.col(f"`{trimmed[measure]}`").cast("string").alias("total"))


def resent_uploads(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each upload with ``original_id``, the earliest upload of equal content (NULL if that is itself).

    Content is the set of distinct raw rows. Two hashes of every distinct row are
    summed per upload, so uploads are compared by their sums and their number of
    distinct rows, whatever the row order, and no upload's rows meet in one task.
    """
    cells = [c for name in ("state", "sale_date", "total", "category") for c in (F.col(name), F.col(name).isNull())]
    hashed = rows.select("upload_id", F.xxhash64(*cells).alias("_a"), F.xxhash64(F.lit(1), *cells).alias("_b"))
    total = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("_a", "_b")]
    contents = (hashed.groupBy("upload_id", "_a", "_b").agg(F.count(F.lit(1)).alias("_copies"))
                .groupBy("upload_id").agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"), *total))
    known = materialize(uploads.select("upload_id", "file_name", "uploaded_at").join(contents, "upload_id", "left"))
    content = ["_distinct", "_a", "_b"]
    first = known.groupBy(*content).agg(F.min(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("_first"))
    return known.join(first, content, "left").select(
        "upload_id", F.when(F.col("_first") != F.col("upload_id"), F.col("_first")).alias("original_id"),
        "file_name", "uploaded_at", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
