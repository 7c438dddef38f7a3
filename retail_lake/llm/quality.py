"""Quality rules whose cutoffs come with a guarantee on rejected good documents.

``measure`` computes counts on whole texts with SQL functions.  ``calibrate``
sets one cutoff per rule and stratum from documents labelled good or poor: going
from the loosest cutoff to stricter ones, each has to pass an exact binomial test
that it rejects at most ``max_loss / number of rules`` of all good documents, at
a level divided by the number of rules and strata.  With probability
``1 - error`` all chosen cutoffs together reject at most ``max_loss`` of the good
documents of every stratum.  A stratum with too few labels gets no cutoffs.

Missing and empty texts have no words and fail the base rule.  A missing stratum
value, and one that is not listed, belongs to the stratum ``other``.  Repeated rows are
judged alike; of repeated labels the lowest counts.  Without labels only the base
rule applies.  The input's columns are kept apart in the struct ``row``, so no
column name can clash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from retail_lake.sources.workspace import job_folder

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
STRATA = ("en", "de", "fr", "es")

#: Share that each rule compares with its cutoff, and the cutoffs from loose to strict.
RULES = {
    "symbols": (lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), (0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.03, 0.02)),
    "capitals": (lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15)),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), (0.45, 0.4, 0.35, 0.3, 0.25, 0.2)),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _following(column: str, by: int) -> Column:
    return F.slice(column, by + 1, F.greatest(F.size(column), F.lit(1)))


def _pair_hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all input columns) with the counts of each whole text and ``base_failed``.

    ``n_repeat_words`` counts the words in three-word windows that occur at least
    twice: the windows' hashes are sorted with their positions, so equal ones
    become neighbours, and each found window adds the words that the one before
    it did not cover.
    """
    given = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    size = F.char_length("t")
    lines = F.filter(F.split("t", "\n"), lambda line: F.length(F.translate(line, SPACE_CHARACTERS, "")) > 0)
    words = given.select(
        "row",
        _without(F.col("t"), SPACE_CHARACTERS).cast("long").alias("word_chars"),
        (size - _without(F.col("t"), SYMBOLS)).cast("long").alias("n_symbols"),
        (size - _without(F.col("t"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
        lines.alias("lines"), F.array_remove(F.split("t", SPACES), "").alias("words"))
    hashed = words.select(
        "row", "word_chars", "n_symbols", "n_capitals", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    counts = ["row", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines",
              F.size("h").cast("long").alias("n_words")]
    pairs = hashed.select(*counts, "h", F.zip_with("h", _following("h", 1), _pair_hash).alias("p"))
    counts[-1] = "n_words"
    triples = pairs.select(*counts, F.zip_with("p", _following("h", 2), _pair_hash).alias("w"))
    # The last two entries lack a third word.
    placed = triples.select(*counts, F.sort_array(F.transform(
        F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
        lambda h, i: F.struct(h.alias("h"), i.alias("i")))).alias("w"))
    found = placed.select(*counts, F.array_sort(F.array_distinct(F.flatten(F.array_compact(F.zip_with(
        "w", _following("w", 1), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i))))))).alias("found"))
    covered = F.aggregate(F.zip_with("found", _following("found", 1), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    # Counts come out of an array of one struct, so that Spark does not copy their long expressions into later filters.
    done = F.struct(*counts[1:], covered.alias("n_repeat_words"))
    return (found.select("row", F.inline(F.array(done)))
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def _stratum(by: str | None) -> Column:
    value = F.col(f"row.{by}") if by else F.lit(None)
    return F.when(value.isin(*STRATA), value).otherwise(F.lit("other"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` draws of chance ``p``; 1 where k is not below the mean."""
    step = math.log(p / (1 - p))
    first = F.struct((n * math.log1p(-p)).alias("log"), F.lit(0.0).alias("sum"))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k), first,
        lambda a, i: F.struct((a.log + F.log((n - i) / (i + 1.0)) + step).alias("log"), (a["sum"] + F.exp(a.log)).alias("sum")),
        lambda a: a["sum"])
    return F.when(k < n * p, total).otherwise(F.lit(1.0))


def loss_counts(measured: DataFrame, by: str | None) -> DataFrame:
    """Good and poor labelled documents that each cutoff of each rule rejects, per stratum.

    ``level`` is the number of a rule's cutoffs that a document exceeds, ``step`` the
    number that it has to reach to be rejected by a cutoff.
    """
    exceeded = [F.struct(F.lit(name).alias("rule"), sum((share() > c).cast("int") for c in cutoffs).alias("level"))
                for name, (share, cutoffs) in RULES.items()]
    levels = (measured.where(~F.col("base_failed"))
              .select(_stratum(by).alias("stratum"), "good", F.inline(F.array(*exceeded)))
              .groupBy("stratum", "rule", "level")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")))
    cutoffs = measured.sparkSession.createDataFrame(
        [(name, len(values) - i, c) for name, (_, values) in RULES.items() for i, c in enumerate(values)],
        "rule string, step int, cutoff double")
    total = W.partitionBy("stratum", "rule")
    return (levels.withColumn("n_good", F.sum("good").over(total))
            .join(F.broadcast(cutoffs), "rule")
            .groupBy("stratum", "rule", "step", "cutoff", "n_good")
            .agg(F.sum(F.when(F.col("level") >= F.col("step"), F.col("good")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("level") >= F.col("step"), F.col("poor")).otherwise(0)).alias("poor")))


def calibrate(measured: DataFrame, by: str | None = "lang", max_loss: float = 0.05,
              error: float = 0.05) -> dict[tuple[str, str], float]:
    """Cutoff of each (stratum, rule) that has one, from measured documents with a boolean ``good``.

    Among the cutoffs that pass, the one rejecting the most poor documents is
    taken, less ten for each good one; the loosest of equals.  At most one row per
    stratum and rule comes back to the caller.
    """
    level = error / (len(RULES) * (len(STRATA) + 1))
    tested = loss_counts(measured, by).withColumn("p", binomial_tail(F.col("good"), F.col("n_good"), max_loss / len(RULES)))
    order = W.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    gain = F.col("poor") - 10 * F.col("good")
    best = (tested.withColumn("p", F.max("p").over(order)).where((F.col("p") <= level) & (gain > 0))
            .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, "step")).alias("cutoff")))
    return {(r.stratum, r.rule): r.cutoff for r in best.collect()}


def accepted(cutoffs: dict[tuple[str, str], float], by: str | None = "lang") -> Column:
    """Whether a measured document passes the base rule and its stratum's cutoffs."""
    passed = ~F.col("base_failed")
    for (stratum, rule), cutoff in sorted(cutoffs.items()):
        passed &= ~((_stratum(by) == stratum) & (RULES[rule][0]() > cutoff))
    return passed


def with_labels(measured: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Measured documents that have a quality label, with ``good``."""
    known = (labels.where(F.col("quality").isNotNull()).groupBy(F.col(key).alias("labelled"))
             .agg((F.min("quality") == 1).alias("good")))
    return measured.join(known, F.col(f"row.{key}") == F.col("labelled")).drop("labelled")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, columns unchanged, that pass the rules calibrated on those with labels.

    Each text is measured once; the rows are stored with their counts in between.
    """
    folder = job_folder(docs.sparkSession, "measured_documents")
    measure(docs).write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)
    cutoffs = calibrate(with_labels(measured.withColumn("row", F.struct("row.doc_id", "row.lang")), labels))
    return measured.where(accepted(cutoffs)).select("row.*")
