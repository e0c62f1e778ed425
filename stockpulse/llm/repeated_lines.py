"""Removing lines that stand, equal or one edit apart, earlier in the collection.

Equal lines are found by hash. Lines one inserted, deleted or replaced character apart are
found through their deletion neighbourhood: variants with one character left out are hashed,
and lines that share a variant are compared. Leaving out every character of every line would
multiply the data, so it is done in two steps. A line is cut into segments, and one edit
leaves all segments but one as they were: lines that agree with no other line outside one
segment are done. The others emit the variants of that one segment.

Everything is DataFrame expressions, and no step gathers the lines of a group: each compares
itself with the earliest of its group only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored

SEGMENT_CHARS = 1024


def _segments() -> Column:
    """How the column ``line`` of ``n`` characters can meet a line one edit apart: one struct per shared length and segment.

    A pair shares the length of its shorter line, so a line takes part with its own length and
    with one less. ``key`` hashes all but the segment, ``middle`` is the segment itself, and
    ``longer`` says that the line has one character more than the shared length.
    """
    line, n = F.col("line"), F.col("n")

    def cut(longer: int) -> Column:
        shared = n - F.lit(longer)
        parts = F.greatest(F.lit(2), F.ceil(shared / F.lit(SEGMENT_CHARS)).cast("int"))

        def segment(i: Column) -> Column:
            start = F.floor(i * shared.cast("long") / parts).cast("int")
            rest = shared - F.floor((i + 1) * shared.cast("long") / parts).cast("int")
            outside = F.xxhash64(shared, i, F.substring(line, F.lit(1), start), F.substring(line, n - rest + 1, rest))
            return F.struct(outside.alias("key"), F.substring(line, start + 1, n - rest - start).alias("middle"), F.lit(bool(longer)).alias("longer"))

        return F.transform(F.sequence(F.lit(0), parts - 1), segment)

    return F.concat(cut(0), cut(1))


def _variants() -> Column:
    """The hashed variants of ``segment``, each with the side it is to be compared with.

    Lines of equal length meet where the same character is left out (``rival`` 0). A longer
    line meets a shorter one where leaving out a character makes it equal (``rival`` 0 for the
    longer line, 1 for the shorter).
    """
    key, middle, longer = F.col("segment.key"), F.col("segment.middle"), F.col("segment.longer")

    def without(p: Column) -> Column:
        return F.concat(F.substring(middle, F.lit(1), p - 1), F.substring(middle, p + 1, F.length(middle)))

    def variant(h: Column, rival: Column) -> Column:
        return F.struct(h.alias("variant"), rival.alias("rival"))

    left_out = F.when(F.length(middle) > 0, F.transform(F.sequence(F.lit(1), F.length(middle)), lambda p: variant(
        F.xxhash64(key, F.when(longer, F.lit(0)).otherwise(p), without(p)), F.lit(0)))).otherwise(F.array())
    return F.when(longer, left_out).otherwise(F.concat(left_out, F.array(variant(F.xxhash64(key, F.lit(0), middle), F.lit(1)))))


def _row(text: Column) -> Column:
    """Tells apart the rows that share an id."""
    return F.xxhash64(text).alias("row")


def _lines(documents: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line")
    return documents.select("doc_id", _row(F.col("text")), lines).where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("n", F.length("line"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` and ``line_no`` (from 0) of every line that an earlier one makes superfluous.

    Earlier means a smaller ``doc_id``, then a smaller line number. Blank lines never count.
    Rows that share an id are told apart by ``row``, a hash of their text; equal rows are taken for
    the same place, so they don't make each other go. Rows without an id keep all their
    lines and count as the earliest.
    """
    place = F.struct("doc_id", "row", "line_no")
    keys = F.transform(_segments(), lambda s: s["key"])
    lines = stored(_lines(documents).select(
        place.alias("place"), F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2"), keys.alias("keys")), "line-keys")
    again = lines.groupBy("h", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    # Written first, so that the join may split the places of a very common line among tasks.
    again = stored(again.drop("last"), "repeated-lines")
    equal = lines.select("place", "h", "h2").join(again, ["h", "h2"]).where("place > first").select("place.*")
    return equal.union(_edited_lines(documents, lines)).where("doc_id is not null").distinct()


def _edited_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Places of lines that stand earlier with one character inserted, left out or replaced.

    The tables in between are written, so that Spark knows their size: texts are shuffled to
    the few lines that may have a neighbour only when these are too many to broadcast.
    """
    met = lines.select("h", "place", F.explode("keys").alias("key"))
    shared = stored(met.groupBy("key").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a != b").select("key"), "shared-segments")
    wanted = met.join(shared, "key").groupBy("h").agg(F.min("place").alias("place")).select("place.*").distinct()
    wanted = stored(wanted.groupBy("doc_id", "row").agg(F.collect_list("line_no").alias("wanted")), "wanted-lines")
    texts = documents.select("doc_id", _row(F.col("text")), F.split("text", "\n").alias("lines")).join(wanted, ["doc_id", "row"])
    chosen = stored(texts.select("doc_id", "row", F.explode(F.transform("wanted", lambda i: F.struct(
        i.alias("line_no"), F.get(F.col("lines"), i).alias("line")))).alias("w")).select(
        F.struct("doc_id", "row", "w.line_no").alias("place"), "w.line", F.length("w.line").alias("n")), "chosen-lines")
    segments = chosen.select("place", F.explode(_segments()).alias("segment")).join(shared, F.col("segment.key") == F.col("key"))
    variants = stored(segments.select("place", F.col("segment.longer").alias("longer"), F.explode(_variants()).alias("v")).select(
        "place", "longer", "v.variant", "v.rival"), "line-variants")

    def earliest(longer: bool) -> Column:
        return F.min(F.when(F.col("longer") == longer, F.col("place")))

    rivals = variants.groupBy("variant").agg(F.count("*").alias("n"), earliest(False).alias("shorter"), earliest(True).alias("longer_one")).where("n > 1").drop("n")
    rival = F.when(F.col("rival") == 0, F.col("shorter")).otherwise(F.col("longer_one"))
    pairs = variants.join(rivals, "variant").select("place", rival.alias("earlier")).where("earlier < place").distinct()
    texts = chosen.select("place", "line")
    both = pairs.join(texts, "place").join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier")
    return both.where(F.levenshtein("line", "other", 1) >= 0).select("place.*")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with their own columns, ``text`` freed from repeated lines.

    A NULL text stays NULL. A document keeps its row when every line goes; its text is then
    empty or holds blank lines only.
    """
    gone = repeated_lines(documents).groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_set("line_no").alias("_gone"))
    rows = documents.select(F.struct("*").alias("_document"), F.col("doc_id").alias("_of"), _row(F.col("text")).alias("_text_row"))
    kept = F.filter(F.split("_document.text", "\n"), lambda x, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("_document.text")).otherwise(F.array_join(kept, "\n"))
    joined = rows.join(gone, (F.col("_of") == F.col("_id")) & (F.col("_text_row") == F.col("_row")), "left")
    return joined.select(F.col("_document").withField("text", text).alias("_document")).select("_document.*")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines it had and lost."""
    documents = read(spark, folder, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    cleaned = drop_repeated_lines(documents)
    left = F.when(F.col("text") == "", F.lit(0)).otherwise(F.size(F.split("text", "\n")))
    return cleaned.select("doc_id", "text", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce(left, F.lit(0)).alias("n_left"))
