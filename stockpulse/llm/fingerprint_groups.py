"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has one bit per position that most of the text's three-word shingles have in
their hashes, so similar texts get similar fingerprints. Near ones are found by the generalised
pigeonhole principle. The 64 bits are cut into parts, correlated bits together, and every part
has a threshold of its own. If thresholds plus one add up to the radius plus one, two
fingerprints within the radius are within the threshold in at least one part. Cuts and
thresholds are chosen by dynamic programming on the number of candidates that a sample lets
expect. Each fingerprint then probes the indexed parts for others within their thresholds.

A part alone is met by chance ever more often as a table grows. So the principle is applied again
to the positions outside of it: cut into one more piece than the radius, two fingerprints within
the radius agree in at least one piece. Only those that meet in a part and agree in a piece of the
rest are candidates, which chance hardly ever makes of two different texts.

Those with a candidate are verified without comparing them in pairs, as copies may come in
thousands: two fingerprints are within two bits exactly if changing at most one bit in each
can make them equal. A changed fingerprint can stem from 65 others at most, so these groups
are small however the data are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.text import read, stored

BITS = 64
SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2  # what one changed bit on either side can bridge
SAMPLE_ROWS = 2_000
MOST_PARTS = 5
_HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes) -> int:
    """Fingerprint of a whole text in UTF-8, A to Z lower-cased; 0 without words.

    Texts of fewer than three words are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = np.unpackbits(hashes[at:at + _HASHES_AT_ONCE].view(np.uint8), bitorder="little")
        ones += part.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit integer, of every row."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(marked, "doc_id long, fingerprint long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Positions in ``parts`` groups of nearly equal size; ``bits`` has one row per sampled fingerprint.

    Each group starts with the first free position and takes those that go along with it most.
    """
    centred = bits - bits.sum(axis=0) / max(len(bits), 1)
    together = np.abs(centred.T @ centred)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) / left:
            nearest = max(free, key=lambda b: together[group, b].sum())
            free.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def pieces(group: list[int], radius: int = RADIUS) -> list[list[int]]:
    """The positions outside of ``group`` in ``radius`` plus one pieces; one empty piece if too few are left."""
    rest = [b for b in range(BITS) if b not in group]
    cuts = [len(rest) * i // (radius + 1) for i in range(radius + 2)]
    return [rest[a:b] for a, b in zip(cuts, cuts[1:])] if len(rest) > radius else [[]]


def choose_parts(sample: np.ndarray, rows: int, radius: int = RADIUS) -> list[tuple[list[int], int]]:
    """Parts (bit positions) and thresholds for the cheapest search among ``rows`` fingerprints.

    The cost of a part is the number of probes that its threshold takes, one for each piece of the
    rest, and the verification of a fingerprint times the chance that a probe meets another one. Thresholds plus one add up to
    ``radius`` plus one; parts left without a share are not searched.
    """
    bits = np.unpackbits(sample.astype(np.int64).view(np.uint8), bitorder="little").reshape(-1, BITS).astype(float)
    half = len(bits) // 2
    best = None
    for parts in range(1, MOST_PARTS + 1):
        groups = correlated_parts(bits, parts)
        plans = {0: (0.0, [])}  # by shares given away: cost and thresholds
        for group in groups:
            a, b = bits[:half, group], bits[half:2 * half, group]
            apart = np.rint(a.sum(1)[:, None] + b.sum(1) - 2 * a @ b.T)
            rest = pieces(group, radius)
            agree = np.zeros(apart.shape, dtype=bool)
            for piece in rest:
                c, d = bits[:half, piece], bits[half:2 * half, piece]
                agree |= np.rint(c.sum(1)[:, None] + d.sum(1) - 2 * c @ d.T) == 0
            options = [(0.0, -1)]
            for threshold in range(radius + 1):
                probes = sum(comb(len(group), i) for i in range(threshold + 1))
                by_chance = sum(probes / 2.0 ** (len(group) + len(piece)) for piece in rest)
                chance = max(float(((apart <= threshold) & agree).mean()) if half else 0.0, by_chance)
                options.append((probes * len(rest) + (BITS + 1) * min(1.0, chance * rows), threshold))
            plans = {
                share: min(((plans[share - t - 1][0] + cost, [*plans[share - t - 1][1], t]) for cost, t in options if share - t - 1 in plans), key=lambda p: p[0])
                for share in range(radius + 2) if any(share - t - 1 in plans for _, t in options)}
        cost, thresholds = plans[radius + 1]
        if best is None or cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def with_candidates(distinct: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """The rows of ``distinct`` whose ``fingerprint`` has another within the threshold in some part
    that also agrees in a piece of the rest."""

    def probes(part: int, group: list[int], piece: list[int], threshold: int) -> Column:
        flips = F.array(*[F.lit(_signed(flip)).cast("long") for n in range(threshold + 1) for flip in combinations(group, n)])
        inside = F.col("fingerprint").bitwiseAND(F.lit(_signed([*group, *piece])).cast("long"))
        return F.transform(flips, lambda flip: F.struct(F.lit(part).alias("part"), inside.bitwiseXOR(flip).alias("value"), (flip == 0).alias("own")))

    cuts = [(group, piece, threshold) for group, threshold in parts for piece in pieces(group)]
    probe = F.explode(F.concat(*[probes(part, *cut) for part, cut in enumerate(cuts)])).alias("probe")
    entries = distinct.select("id", "fingerprint", probe).select("id", "fingerprint", "probe.*")
    met = entries.groupBy("part", "value").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("own").alias("held"))
    # Written first, so that the join may split the entries of a very common value among tasks.
    met = stored(met.where("held and low != high").select("part", "value"), "fingerprint-parts")
    return entries.join(met, ["part", "value"]).select("id", "fingerprint").distinct()


def near_links(candidates: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all ids whose fingerprints are within two bits, and no others."""
    flips = F.array(*[F.lit(_signed(f)).cast("long") for f in [(), *((b,) for b in range(BITS))]])
    changed = candidates.select("id", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("changed"))
    groups = changed.groupBy("changed").agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    return groups.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a != b").distinct()


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in its group.

    Documents are in one group if a chain of fingerprints, each within two bits of the next,
    joins them. NULL, empty and blank texts have fingerprint zero and are grouped like others.
    Repeated rows stay repeated. Rows without an id are left out.
    """
    marked = stored(fingerprints(documents.where("doc_id is not null")), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    # A bounded sample, picked by hash, reaches the driver.
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64(F.lit(7), "fingerprint")).limit(SAMPLE_ROWS).select("fingerprint").collect()], dtype=np.int64)
    links = near_links(with_candidates(distinct, choose_parts(sample, distinct.count())))
    groups = distinct.join(connected_components(links).withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
    groups = stored(groups.select("fingerprint", F.coalesce("root", "id").alias("component_id")), "fingerprint-groups")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of similar documents it belongs to."""
    return fingerprint_groups(read(spark, folder, "documents"))
