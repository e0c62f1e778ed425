"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A document is the set of its five-word shingles, weighted by how often each occurs. Every
shingle sends arrivals of a Poisson process, at a rate equal to its weight, to random places
of a signature, and each place keeps the shingle that arrived first. Two signatures agree in a
place with a chance equal to the documents' probability Jaccard similarity. Shingles stop
sending once nothing they send could be first.

Equal texts are collapsed beforehand. Signatures are cut into bands, and documents that agree
in a band are candidates. A band's group may be of any size, so its members are not paired
with each other but with a few of them: the one that shares most bands with others, which is
the original among its copies, and some at random, different in each band. The share of common
shingles is then verified on the whole texts, and links are joined into classes.

Documents written on one template may all share bands while only some are near duplicates, and
a few partners can miss those. So documents whose band still holds more than one class get a
second look, by their rarest shingles: two sets can't be similar enough without sharing one.
All documents of different classes that share a rare shingle are compared, first by small bitmaps
that bound how many shingles differ, then in full. So no link is lost between documents that share
a band, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.text import read, stored, windows, word_hashes, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 6
RANDOM_PARTNERS = 3
BITMAP_WORDS = 16  # of 64 bits, in the bitmap of a document's shingles
FILTER_BITS = 26  # places in the bitmap of wanted ids
_WORDS_AT_ONCE = 2_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signatures(shingles: np.ndarray, owners: np.ndarray, documents: int, places: int) -> np.ndarray:
    """ProbMinHash signatures, one row per document, of ``shingles`` (hashes) held by ``owners``.

    Repeats of a shingle within a document are its weight. Rows without shingles are 0.
    """
    own = owners.astype(np.uint64) << np.uint64(40)
    keys, weights = np.unique(own | (shingles >> np.uint64(24)), return_counts=True)
    owner, element = (keys >> np.uint64(40)).astype(np.int64), _mix(keys & np.uint64((1 << 40) - 1))
    first = np.full(documents * places, np.inf)
    result = np.zeros(documents * places, dtype=np.uint64)
    alone = np.bincount(owner, minlength=documents) == 1
    single = alone[owner]
    result.reshape(documents, places)[owner[single]] = element[single][:, None]
    owner, element, rate = owner[~single], element[~single], weights[~single].astype(float)
    at, drawn = np.zeros(len(owner)), element
    while len(owner):
        drawn = _mix(drawn + np.uint64(0xA24BAED4963EE407))
        at = at - np.log(((drawn >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)) / rate
        slot = owner * places + (_mix(drawn ^ element) % np.uint64(places)).astype(np.int64)
        np.minimum.at(first, slot, at)
        won = first[slot] == at
        result[slot[won]] = element[won]
        # A shingle's next arrival is later still: stop when every place has an earlier one.
        going = at < first.reshape(documents, places).max(axis=1)[owner]
        owner, element, rate, at, drawn = owner[going], element[going], rate[going], at[going], drawn[going]
    return result.reshape(documents, places)


def band_keys(documents: DataFrame) -> DataFrame:
    """``doc_id``, a 128-bit digest of the text and one key per band (NULL without words).

    Texts of one to four words are one shingle.
    """
    places = BANDS * BAND_ROWS

    def sketch(hashes: pa.ListArray) -> np.ndarray:
        bounds = hashes.offsets.to_numpy().astype(np.int64)
        flat = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)[bounds[0]:bounds[-1]]
        sizes = np.diff(bounds)
        owners = np.repeat(np.arange(len(sizes)), sizes)
        rolled = np.zeros(max(len(flat) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled = _mix(rolled + flat[k:k + len(rolled)])
        inside = owners[:len(rolled)] == owners[SHINGLE_WORDS - 1:]
        signature = signatures(rolled[inside], owners[:len(rolled)][inside], len(sizes), places)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sizes), axis=0)
        for row in range(BAND_ROWS):
            keys = _mix(keys + signature[:, row::BAND_ROWS])
        return keys.view(np.int64)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first = np.cumsum(np.diff(batch.column(3).offsets.to_numpy()), dtype=np.int64), 0
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + _WORDS_AT_ONCE, side="right")))
                part = batch.slice(first, last - first)
                hashes = pa.concat_arrays([part.column(3)])
                keys = sketch(hashes)
                empty = np.diff(hashes.offsets.to_numpy()) == 0
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()), mask=pa.array(empty))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), lists], ["doc_id", "h", "h2", "keys"])
                first = last

    hashed = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("h2"),
        word_hashes(words(F.col("text"))).alias("hashes"))
    missing = F.greatest(F.lit(SHINGLE_WORDS) - F.size("hashes"), F.lit(0))
    padded = F.when(F.size("hashes") > 0, F.concat("hashes", F.array_repeat(F.lit(0).cast("long"), missing))).otherwise(F.col("hashes"))
    return hashed.withColumn("hashes", padded).mapInArrow(keyed, "doc_id long, h long, h2 long, keys array<long>")


def shared_bands(keyed: DataFrame) -> DataFrame:
    """``id``, ``key`` and ``n``, the members of the band, for bands of two or more; ``keyed`` holds ``id`` and ``keys``."""
    entries = keyed.select("id", F.explode("keys").alias("key"))
    groups = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(groups, "key")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs of ``id`` and ``partner`` that share a band; ``shared`` comes from ``shared_bands``.

    ``leading`` tells the partners that stand out in a band from those picked at random.
    The number of pairs grows in proportion to the documents, whatever the groups' sizes. What these
    partners miss in bands that still hold several classes, ``overlooked_links`` finds exactly.
    """
    standing = shared.groupBy("id").agg(F.sum(F.log2("n")).alias("standing"))
    ranked = shared.join(standing, "id")
    partners = ranked.groupBy("key").agg(
        F.max(F.struct("standing", "id")).getField("id").alias("p"),
        *[F.min(F.struct(F.xxhash64(F.lit(i), "key", "id").alias("r"), "id")).getField("id").alias(f"p{i}") for i in range(RANDOM_PARTNERS)])
    chosen = F.array(F.struct(F.col("p").alias("partner"), F.lit(True).alias("leading")), *[
        F.struct(F.col(f"p{i}").alias("partner"), F.lit(False).alias("leading")) for i in range(RANDOM_PARTNERS)])
    paired = shared.join(partners.select("key", chosen.alias("partners")), "key").select("id", F.explode("partners").alias("p"))
    return paired.select("id", "p.*").where("id != partner").groupBy("id", "partner").agg(F.bool_or("leading").alias("leading"))


def likely_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not in ``wanted``.

    A join with ``wanted`` is still needed; this spares it the shuffle of texts that would find no
    partner. Ids are hashed to places of a bitmap of fixed size, held in words of 64 bits, so at
    most 2**20 rows of two numbers are broadcast. The fuller the bitmap, the more rows pass.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long")), 64 - FILTER_BITS)
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = wanted.groupBy(word.alias("_word")).agg(F.bit_or(flag).alias("_bits"))
    return rows.join(F.broadcast(bitmap), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``set``, the shingles of the whole text, of the documents whose ``doc_id`` is in ``wanted``."""
    texts = likely_rows(documents.select("doc_id", "text"), wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"])
    hashed = texts.select("doc_id", word_hashes(words(F.col("text"))).alias("_h"))
    shingles = F.when(F.size("_h") < SHINGLE_WORDS, F.array(F.xxhash64("_h"))).otherwise(windows("_h", SHINGLE_WORDS))
    narrow = F.array_distinct(F.transform(shingles, lambda x: F.shiftright(x, 32).cast("int")))
    return stored(hashed.select("doc_id", narrow.alias("set")), "shingle-sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose ``sets`` share at least ``similarity`` of what both hold together."""

    def of(side: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(side), F.col("set").alias(f"set_{side}"))

    common = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(F.col("common") >= similarity * (F.col("total") - F.col("common"))).select("a", "b")


def verified_links(pairs: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` between documents whose sets of shingles, taken from the whole texts, are
    similar enough. Leading partners come first; of the other pairs, those whose documents are
    linked to the same leading partner are in one class already and need no look."""
    sets = shingle_sets(documents, pairs.select(F.explode(F.array("id", "partner")).alias("doc_id")).distinct())

    def similar(some: DataFrame) -> DataFrame:
        return similar_pairs(some, sets, similarity)

    led = stored(similar(pairs.where("leading").select(F.col("id").alias("a"), F.col("partner").alias("b"))), "leading-links")
    leader = led.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("of")), F.struct(F.col("b").alias("id"), F.col("b").alias("of")))).alias("l"))
    leader = leader.groupBy("l.id").agg(F.min("l.of").alias("of"))
    others = pairs.where("not leading").select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct()
    known = others.join(leader.toDF("a", "of_a"), "a", "left").join(leader.toDF("b", "of_b"), "b", "left")
    open_pairs = known.where("of_a is null or of_b is null or of_a != of_b").select("a", "b")
    return led.union(similar(open_pairs))


def shingle_bitmap(shingle: str) -> Column:
    """Aggregate of ``BITMAP_WORDS`` numbers, in which each of a set's shingles turns over one bit.

    Shingles that two sets share turn over the same bits, so their bitmaps differ in no more bits
    than the sets do in shingles.
    """
    word, bit = F.pmod(shingle, F.lit(BITMAP_WORDS)), F.shiftrightunsigned(shingle, 16).bitwiseAND(F.lit(63)).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return F.array(*[F.bit_xor(F.when(word == i, flag).otherwise(F.lit(0).cast("long"))) for i in range(BITMAP_WORDS)])


def rare_pairs(documents: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of documents of different classes that share a rare shingle and may be similar.

    ``documents`` holds ``doc_id``, its class ``root``, its ``rare`` shingles, and the ``size`` and
    ``bitmap`` of its whole set. Pairs are told apart by their bitmaps while they are joined, so
    only likely ones are written. Shingles with the same holders count once.
    """
    entries = stored(documents.select("doc_id", "root", F.explode("rare").alias("key")), "rare-shingles")
    holders = [F.bit_xor(F.xxhash64(F.lit(i), "doc_id")).alias(f"h{i}") for i in range(2)]
    groups = entries.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), *holders).where("low != high")
    groups = stored(groups.groupBy("h0", "h1").agg(F.min("key").alias("key")).select("key"), "rare-groups")
    # Written first, so that the join may split a group with very many documents among tasks.
    members = stored(entries.join(groups, "key").select("key", "doc_id").join(documents.select("doc_id", "root", "size", "bitmap"), "doc_id"), "rare-members")
    a, b = members.alias("a"), members.alias("b")
    bits = [F.bit_count(F.col("a.bitmap")[i].bitwiseXOR(F.col("b.bitmap")[i])) for i in range(BITMAP_WORDS)]
    differing = F.greatest(sum(bits[1:], bits[0]), F.abs(F.col("a.size") - F.col("b.size")))
    likely = differing * (1 + similarity) <= (F.col("a.size") + F.col("b.size")) * (1 - similarity) + 1e-6
    apart = (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, (F.col("a.key") == F.col("b.key")) & apart & likely).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def overlooked_links(shared: DataFrame, roots: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` that the first search missed between documents of different classes.

    ``roots`` holds the classes so far. Documents that share a band with two or more others, not
    all of one class, are compared by their rarest shingles. Of a document's shingles, sorted
    from the rarest on, all but the share ``similarity`` and one more suffice: what two similar
    sets have in common can't lie in the rest alone.
    """
    classed = shared.join(roots, "id", "left").select("key", "id", "n", F.coalesce("root", "id").alias("root"))
    mixed = classed.where("n > 2").groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    # Written first, like the frequencies below, so that joins may split what is very common.
    wanted = stored(classed.join(stored(mixed, "mixed-bands"), "key").select(F.col("id").alias("doc_id"), "root").distinct(), "mixed-documents")
    sets = shingle_sets(documents, wanted.select("doc_id"))
    held = sets.select("doc_id", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    frequency = stored(held.groupBy("shingle").agg(F.count("*").alias("n")), "shingle-frequencies")
    sorted_sets = held.join(frequency, "shingle").groupBy("doc_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("rarest"), shingle_bitmap("shingle").alias("bitmap"))
    needed = (F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1).cast("int")
    rare = F.transform(F.filter(F.slice("rarest", F.lit(1), needed), lambda s: s["n"] > 1), lambda s: s["shingle"].cast("long"))
    rarest = stored(sorted_sets.select("doc_id", "size", "bitmap", rare.alias("rare")).join(wanted, "doc_id"), "rarest-shingles")
    pairs = rare_pairs(rarest, similarity)
    known = pairs.join(roots.toDF("a", "of_a"), "a", "left").join(roots.toDF("b", "of_b"), "b", "left")
    return similar_pairs(known.where("coalesce(of_a, a) != coalesce(of_b, b)").select("a", "b"), sets, similarity)


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the document's near duplicates.

    Equal texts are always in one class, also empty ones; NULL texts are equal to each other.
    Rows without an id are left out.
    """
    documents = documents.where("doc_id is not null")
    keyed = stored(band_keys(documents), "band-keys")
    texts = stored(keyed.groupBy("h", "h2").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")), "distinct-texts")
    shared = stored(shared_bands(texts.where("keys is not null")), "shared-bands")
    pairs = stored(candidate_pairs(shared), "candidate-pairs")
    roots = connected_components(verified_links(pairs, documents, similarity))
    overlooked = overlooked_links(shared, roots, documents, similarity)
    roots = connected_components(roots.toDF("a", "b").union(overlooked))
    classes = texts.select("h", "h2", "id").join(roots, "id", "left").select("h", "h2", F.coalesce("root", "id").alias("class_id"))
    return keyed.select("doc_id", "h", "h2").join(classes, ["h", "h2"]).select("doc_id", "class_id")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id, with its own columns.

    Of rows that repeat an id one stays. Rows without an id are kept as they are.
    """
    kept = duplicate_classes(documents, similarity).where("doc_id = class_id").select(F.col("doc_id").alias("_id")).distinct()
    rows = documents.select(F.struct("*").alias("_document"), F.col("doc_id").alias("_of"))
    one = Window.partitionBy("_of").orderBy(F.xxhash64("_document.text"))
    unique = rows.join(kept, F.col("_of") == F.col("_id"), "left_semi").withColumn("_n", F.row_number().over(one)).where("_n = 1")
    return unique.select("_document").union(rows.where("_of is null").select("_document")).select("_document.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return duplicate_classes(read(spark, folder, "documents"))
