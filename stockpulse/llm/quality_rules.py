"""Quality rules whose cutoffs come with a bound on good documents lost.

Each rule rejects a document when a share measured on its text (symbols, capitals, repeated
lines, ...) exceeds a cutoff. Labelled documents serve as the holdout: for every language,
rule and cutoff, the good documents that would be rejected are counted, and a cutoff is only
usable when an exact binomial test shows that its false-rejection rate lies below the
allowed one. A rule's cutoffs are tested from the most lenient on until one fails, so only the
number of rules and languages calls for a correction, and the allowed rate is divided among
the rules: the bound holds for all rules and languages together. Among usable cutoffs,
each rule takes the one that rejects most bad documents, a good one lost weighing as much as
ten bad ones caught, and of equals the most lenient.

All of it is DataFrame expressions: texts are measured once, and everything after works on
a few numbers per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored, windows, word_hashes, words

SYMBOLS = r"[#*$%&|<>]"
RULES = ("symbol_share", "capital_share", "exclamation_share", "repeated_line_share", "repeated_word_share")
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
LANGUAGES = ("en", "de", "es", "fr")
MIN_WORDS = 50
_PLACE_BITS = 28  # places of words within one text


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, taken eight steps further out where it is exact to 1e-10."""
    z = n + F.lit(9.0)
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
    series = series + 1 / (12 * z) - 1 / (360 * F.pow(z, F.lit(3.0))) + 1 / (1260 * F.pow(z, F.lit(5.0)))
    steps = F.log(n + 1.0)
    for k in range(2, 9):
        steps = steps + F.log(n + float(k))
    return series - steps


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed downwards from k, for k below the mean.

    From the mean upwards the result is 1, which no test here would accept anyway. Terms
    beyond ten standard deviations are below the precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    steps = F.sequence(F.lit(1), (F.sqrt(n) * 10 * math.sqrt(p * (1 - p)) + 50).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        ratio = F.greatest(k - j + 1, F.lit(0.0)) / (n - k + j) * ((1 - p) / p)
        term = acc["term"] * ratio
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(steps, start, add, lambda acc: acc["total"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * total)


def _repeated_words() -> Column:
    """Words lying in a three-word window that the text holds twice or more, from ``_tri``.

    Windows are sorted by hash, then place, so equal ones are neighbours.
    """
    n = F.size("_tri")
    place = F.lit((1 << _PLACE_BITS) - 1)
    ordered = F.sort_array(F.transform("_tri", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("at"))))

    def pair(a: Column, b: Column) -> Column:
        return F.when(a["h"] == b["h"], F.shiftleft(a["at"], _PLACE_BITS).bitwiseOR(b["at"])).otherwise(F.lit(-1).cast("long"))

    pairs = F.transform(F.array(ordered), lambda s: F.array_remove(
        F.zip_with(F.slice(s, F.lit(1), n - 1), F.slice(s, F.lit(2), n - 1), pair), F.lit(-1).cast("long")))
    starts = F.transform(pairs, lambda p: F.sort_array(F.array_distinct(F.concat(
        F.transform(p, lambda x: F.shiftright(x, _PLACE_BITS)), F.transform(p, lambda x: x.bitwiseAND(place))))))
    # Each start covers three words, or fewer when the next start comes sooner.
    covered = F.transform(starts, lambda s: F.aggregate(
        F.zip_with(s, F.slice(s, F.lit(2), F.greatest(F.size(s), F.lit(1))),
                   lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)).cast("long")),
        F.lit(0).cast("long"), lambda total, x: total + x))
    return F.when(F.size(F.array_distinct("_tri")) < n, covered[0]).otherwise(F.lit(0).cast("long"))


def measure_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Word, symbol and repetition counts of every text, and the shares the rules look at.

    A NULL text counts as empty: every count is 0 and every share 0. Other columns are left out.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(stratum_col).alias("stratum"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    split = texts.select("doc_id", "stratum", "_text", words(F.col("_text")).alias("_words"),
                         F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    solid = split.select(
        "doc_id", "stratum", F.size("_words").cast("long").alias("n_words"),
        F.array_join("_words", "").alias("_solid"), word_hashes(F.col("_words")).alias("_h"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )

    def count(pattern: str) -> Column:
        return (F.length("_solid") - F.length(F.regexp_replace("_solid", pattern, ""))).cast("long")

    counted = solid.select(
        "doc_id", "stratum", "n_words", F.length("_solid").cast("long").alias("word_chars"),
        count(f"{SYMBOLS}+").alias("n_symbols"), count("[A-Z]+").alias("_capitals"), count("!+").alias("_exclamations"),
        "n_dup_lines", "_n_lines", windows("_h", 3).alias("_tri"),
    )
    full = counted.select("*", _repeated_words().alias("n_repeat_words")).drop("_tri")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0)).cast("double")

    return full.select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_capitals", "word_chars").alias("capital_share"),
        share("_exclamations", "word_chars").alias("exclamation_share"),
        share("n_dup_lines", "_n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
    )


def _stratum(column: str, strata: tuple[str, ...]) -> Column:
    return F.when(F.col(column).isin(*strata), F.col(column)).otherwise(F.lit("other"))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, strata: tuple[str, ...] = LANGUAGES,
                   false_rejections: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum and rule with its ``cutoff``; rules without a usable one are absent.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; NULL rows are ignored). A document
    counts once, however often it is labelled; one labelled both ways doesn't count. With
    probability ``1 - error``, in every stratum at most ``false_rejections`` of the good
    documents exceed any cutoff returned. The result has at most ``len(strata) + 1`` rows a rule.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.min("quality").alias("_good"), F.max("quality").alias("_most")).where("_good = _most").drop("_most")
    holdout = measured.where(~F.col("base_failed")).join(marks, F.col("doc_id") == F.col("_id"))
    shares = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("share")) for r in RULES]))
    exceeded = sum((F.col("m.share") > F.lit(c)).cast("int") for c in CUTOFFS)
    levels = (
        holdout.select(_stratum("stratum", strata).alias("stratum"), "_good", shares.alias("m"))
        .groupBy("stratum", F.col("m.rule").alias("rule"), exceeded.alias("level"))
        .agg(F.count_if(F.col("_good") == 1).alias("good"), F.count_if(F.col("_good") == 0).alias("bad"))
    )
    # A document at level L exceeds the first L cutoffs.
    cutoffs = F.array(*[F.lit(c) for c in CUTOFFS])
    tested = levels.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n"),
        *[F.sum(F.when(F.col("level") > i, F.col(side)).otherwise(0)).alias(f"{side}_{i}")
          for side in ("good", "bad") for i in range(len(CUTOFFS))],
    ).select("stratum", "rule", "n", F.posexplode(F.array(*[
        F.struct(F.col(f"good_{i}").alias("good"), F.col(f"bad_{i}").alias("bad")) for i in range(len(CUTOFFS))
    ])).alias("i", "lost"))
    tests = (len(strata) + 1) * len(RULES)
    fails = binomial_cdf(F.col("lost.good"), F.col("n"), false_rejections / len(RULES)) > error / tests
    lenient_first = Window.partitionBy("stratum", "rule").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usable = tested.withColumn("_failed", F.bool_or(fails).over(lenient_first)).where(~F.col("_failed") & (F.col("lost.bad") > 10 * F.col("lost.good")))
    best = Window.partitionBy("stratum", "rule").orderBy(
        (F.col("lost.bad") - 10 * F.col("lost.good")).desc(), F.col("i").desc())
    return usable.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(
        "stratum", "rule", cutoffs[F.col("i")].alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, strata: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """``measured`` plus ``kept``: false when the base rules fail or a share exceeds its cutoff."""
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_of")).agg(
        *[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"_{r}") for r in RULES])
    # One row per stratum, so at most len(strata) + 1 rows are broadcast.
    joined = measured.join(F.broadcast(by_stratum), _stratum("stratum", strata) == F.col("_of"), "left")
    over = F.lit(False)
    for r in RULES:
        over = over | F.coalesce(F.col(r) > F.col(f"_{r}"), F.lit(False))
    return joined.select(*measured.columns, (~F.col("base_failed") & ~over).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs calibrated on the labelled ones."""
    measured = stored(measure_texts(read(spark, folder, "documents")), "text-measures")
    cutoffs = choose_cutoffs(measured, read(spark, folder, "labels"))
    return judge(measured, cutoffs)
