"""Quality rules judged per document and per host.

A few rules reject a document by itself (too few words, or mostly text that
repeats within the document). The others are only hints: a table of symbols or
a long list can be sound on a good site. They count where the whole host shows
the fault: failures are summed per host, each host's failure rate is shrunk
towards the corpus by an empirical beta prior (so that a host with three pages
is not condemned by two of them), and a document is rejected when it fails a
rule that its host fails habitually. A document that passes every rule is
always kept.

Null texts have no words; documents without a host share one host of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from panelcast.llm.text import let, spaced_words, text_of, window_hashes
from panelcast.operators.joins import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: A host's shrunken failure rate of a rule from which the rule counts for its documents.
HOST_FAILURE_RATE = 0.3

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered_by_repeats(hashes: Column, n: int) -> Column:
    """How many words lie in windows whose hash occurs at least twice."""
    def positions(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda x, i: (
            F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(ranked, i + 1)["h"] == x["h"], F.lit(False))))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        let(ranked, positions), start,
        lambda acc, i: F.struct((i + n).alias("end"),
                                (acc["words"] + i + n - F.greatest(i, acc["end"])).alias("words")),
        lambda acc: acc["words"])


def document_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as one struct column ``doc``, with the counts that the rules read."""
    body = text_of(F.col("doc")[text])
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    hashes = F.col("hashes")
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
            .withColumn("words", spaced_words(body))
            .withColumn("hashes", window_hashes(F.col("words"), REPEAT_WINDOW))
            .withColumn("lines", lines)
            .select(
                "doc",
                F.size("words").cast("long").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.size("lines").cast("long").alias("n_lines"),
                F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(_covered_by_repeats(hashes, REPEAT_WINDOW)).cast("long").alias("n_repeat_words")))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_rules() -> dict[str, Column]:
    """The rules that count only where a whole host fails them."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word_length": (F.col("word_chars") < 3 * words) | (F.col("word_chars") > 12 * words),
    }


def host_key(host: Column) -> Column:
    """The host, with a value of its own for documents that have none."""
    return F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit("none"))


def host_verdicts(metrics: DataFrame, host: str = "source", rate: float = HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: for each rule its shrunken failure rate and whether the rule counts there.

    The prior of a rule is the beta distribution whose mean and variance match
    the failure rates of all hosts (each weighted by its documents, less the
    variance that chance alone explains). It is fitted from sums over hosts.
    """
    rules = host_rules()
    counts = metrics.groupBy(host_key(F.col("doc")[host]).alias("host")).agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.count_if(rule).alias(f"{name}_failures") for name, rule in rules.items()])
    sums = [F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("hosts")]
    for name in rules:
        failures = F.col(f"{name}_failures")
        sums += [F.sum(failures).alias(name), F.sum(failures * failures / F.col("docs")).alias(f"{name}_squares")]
    total = counts.agg(*sums).first()
    verdicts = [F.col("host")]
    for name in rules:
        alpha, beta = _beta_prior(total["docs"] or 0, total["hosts"], total[name] or 0, total[f"{name}_squares"] or 0.0)
        shrunk = (F.col(f"{name}_failures") + alpha) / (F.col("docs") + alpha + beta)
        verdicts += [shrunk.alias(f"{name}_rate"), (shrunk >= rate).alias(f"{name}_counts")]
    return counts.select(*verdicts)


def _beta_prior(docs: int, hosts: int, failures: int, squares: float) -> tuple[float, float]:
    """Alpha and beta by the method of moments; ``squares`` is the sum of docs * rate^2 over hosts."""
    if not docs:
        return 1.0, 1.0
    mean = min(max(failures / docs, 1e-6), 1 - 1e-6)
    by_chance = mean * (1 - mean) * hosts / docs
    between = max(squares / docs - mean * mean - by_chance, 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    return mean * strength, (1 - mean) * strength


def apply_verdicts(metrics: DataFrame, verdicts: DataFrame, host: str = "source") -> DataFrame:
    """``metrics`` with ``base_failed`` and ``kept``."""
    joined = lookup_join(metrics.withColumn("host", host_key(F.col("doc")[host])), verdicts, ["host"], derived=True)
    rejected = base_failed()
    for name, rule in host_rules().items():
        rejected = rejected | (rule & F.col(f"{name}_counts"))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~rejected)


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with the columns they came with.

    The counts are computed twice, once for the hosts and once for the
    documents: that is cheaper than storing or shuffling all texts.
    """
    metrics = document_metrics(docs, text)
    return apply_verdicts(metrics, host_verdicts(metrics, host), host).filter("kept").select("doc.*")
