"""Mixing sources to target weights by Pareto order sampling.

Every document gets an expected number of copies: its source's target size divided by the
source's size. The whole part of it is certain. The remainder is a sampling task: each
document has an inclusion chance, a random number turns into odds that are divided by the
odds of inclusion, and documents are taken in rising order of that rank. The sample's size is
fixed in words: a source takes documents until the remainder of its target is filled.

The order of a source is never sorted in one task. Ranks fall into ranges whose sizes are
added up first; only the one range per source in which the target is reached is sorted.
Random numbers are hashes of ids and seed, so reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored, words

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, both in words.

    ``sizes`` holds ``source`` and ``size``. Sources in code-point order, NULL last, take the
    ``weights`` in turn and share the size of everything. A target stops at ``most`` times
    its source's size; the excess goes to the others by weight until none is above.
    Only sources, one row each, are put in one order; documents are not.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(place) - 1) % len(weights)
    weighted = by_source.select("source", "source_size", F.array(*[F.lit(float(w)) for w in weights])[turn].alias("_w"))
    # The sources that reach their limit first are those with the least size per weight.
    # Walking in that order, a source is limited if its fair share of what is left exceeds it.
    order = Window.orderBy(F.col("source_size") / F.col("_w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    walked = weighted.select(
        "source", "source_size", "_w",
        (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))).alias("_left"),
        F.sum("_w").over(after).alias("_weights"),
    ).withColumn("_level", F.col("_left") / F.col("_weights"))
    limited = F.col("_level") * F.col("_w") >= most * F.col("source_size")
    level = F.min(F.when(~limited, F.struct((F.col("source_size") / F.col("_w")).alias("k"), F.col("_level").alias("level")))).over(everything)
    return walked.select(
        "source", "source_size",
        F.when(limited, F.lit(float(most)) * F.col("source_size")).otherwise(level["level"] * F.col("_w")).cast("double").alias("target"))


def _uniform(columns: list[str], seed: int) -> Column:
    """A number in (0, 1) that depends on the columns and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(1 << 52)


def _share() -> Column:
    """How likely a text is taken for its size, beside a long one."""
    return 0.5 + F.least(F.col("size") / 512.0, F.lit(1.0)) / 2


def _ranked(df: DataFrame, seed: int) -> DataFrame:
    """``df`` with each document's certain copies and its place in the order of its source.

    Within a source, short texts are up to half as likely to be taken as texts of 512 words or
    more, so that scraps do not crowd the sample. Chances are scaled by ``mean_share``, so that
    what they let expect still adds up to the remaining target.
    """
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(expected + 1e-9)
    chance = F.greatest(F.least((expected - whole) * _share() / F.col("mean_share"), F.lit(1 - 1e-9)), F.lit(1e-9))
    u = _uniform(["doc_id", "size"], seed)
    rank = (u / (1 - u)) / (chance / (1 - chance))
    return df.withColumns({
        "_whole": whole.cast("long"),
        "_place": F.struct(rank.alias("rank"), F.col("doc_id").alias("id")),
        "_range": F.floor(rank / (1 + rank) * RANGES).cast("int"),
    })


def sampling_plan(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """How far each source's documents are taken: one row per source.

    ``sized`` holds ``doc_id``, ``source`` and ``size``; ``targets`` comes from
    ``source_targets``. What is found out per source is written, so that Spark knows that it is
    small and leaves the documents where they are. Documents up to place ``last`` are taken once more than the certain
    copies, and so is the document ``filler``, the one whose size comes nearest to the gap
    that is left. Equal ids of equal size are taken together.
    """
    by = F.col("source").eqNullSafe(F.col("_source"))  # documents without a source are a source of their own

    def per_source(df: DataFrame, *columns: Column) -> DataFrame:
        return df.groupBy(F.col("source").alias("_source")).agg(*columns)

    shares = per_source(sized, (F.sum(F.col("size") * _share()) / F.greatest(F.sum("size"), F.lit(1))).alias("mean_share"))
    shares = shares.select(F.col("_source").alias("_of"), F.when(F.col("mean_share") > 0, F.col("mean_share")).otherwise(1.0).alias("mean_share"))
    figures = stored(targets.withColumnRenamed("source", "_source").join(shares, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"), "source-targets")
    rest = F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))
    ranked = _ranked(sized.join(figures, by, "left").drop("_source"), seed).withColumn("_rest", rest)
    # A source whose target is met by whole copies takes no sample, so nothing of it is put in order.
    ranges = ranked.where("_rest >= 1").groupBy("source", "_range").agg(F.sum("size").alias("_size"), F.first("_rest").alias("_rest"))
    ranges = ranges.withColumn("_before", F.sum("_size").over(Window.partitionBy("source").orderBy("_range")) - F.col("_size"))
    border = stored(per_source(ranges.where("_before <= _rest"), F.max(F.struct("_range", "_before")).alias("_border")), "source-borders")
    at_border = ranked.join(border, by).drop("_source").where("_range = _border._range")
    taken = F.col("_border._before") + F.sum("size").over(Window.partitionBy("source").orderBy("_place"))
    reached = stored(per_source(
        at_border.withColumn("_taken", taken),
        F.max(F.when(F.col("_taken") <= F.col("_rest"), F.col("_place"))).alias("last"),
        F.max("_border._range").alias("_last_range"),
        (F.first("_rest") - F.greatest(F.max("_border._before"), F.coalesce(F.max(F.when(F.col("_taken") <= F.col("_rest"), F.col("_taken"))), F.lit(0)))).alias("_gap")), "source-ends")
    later = ranked.join(reached, by).drop("_source").where(~_within()).where("size > 0 and abs(_gap - size) < _gap")
    filler = per_source(later, F.min(F.struct(F.abs(F.col("_gap") - F.col("size")), F.col("_place"))).getField("_place").alias("filler"))
    same = F.col("_source").eqNullSafe(F.col("_of"))
    return (
        figures.join(reached.withColumnRenamed("_source", "_of"), same, "left").drop("_of")
        .join(filler.withColumnRenamed("_source", "_of"), same, "left").drop("_of")
        .select(F.col("_source").alias("source"), "source_size", "target", "mean_share", "last", "_last_range", "filler"))


def _within() -> Column:
    """Whether a document's place comes no later than the last one taken in its source."""
    return (F.col("_range") < F.col("_last_range")) | F.coalesce((F.col("_range") == F.col("_last_range")) & (F.col("_place") <= F.col("last")), F.lit(False))


def with_copies(sized: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``sized`` plus ``source_size``, ``target`` and ``copies``, the times each row is taken."""
    joined = sized.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    once_more = F.coalesce(_within(), F.lit(False)) | F.coalesce(F.col("_place") == F.col("filler"), F.lit(False))
    copies = F.col("_whole") + F.when(once_more, F.lit(1)).otherwise(F.lit(0))
    return _ranked(joined, seed).select(*sized.columns, "source_size", "target", copies.alias("copies"))


def text_size(text: Column) -> Column:
    """Size of a text in words; 0 for NULL."""
    return F.size(words(text)).cast("long")


def mix_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Texts are not shuffled unless the table of sources is too large to broadcast.
    """
    sized = stored(documents.select("doc_id", "source", text_size(F.col("text")).alias("size")), "text-sizes")
    plan = stored(sampling_plan(sized, source_targets(sized), seed), "sampling-plan")
    rows = documents.select(F.struct("*").alias("_document"), "doc_id", "source", text_size(F.col("text")).alias("size"))
    taken = with_copies(rows, plan, seed).where("copies > 0")
    return taken.select("_document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sized = stored(read(spark, folder, "documents").select("doc_id", "source", text_size(F.col("text")).alias("size")), "text-sizes")
    mixed = with_copies(sized, stored(sampling_plan(sized, source_targets(sized)), "sampling-plan"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
