"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become binary codes: rotations learned on a sample turn them so that the signs of
their coordinates keep as much as possible of their position, and several rotations together
give long codes. A code is split into substrings, and each substring has its own index from
value to vectors. Codes within a Hamming radius must agree with the query's up to the radius
divided by the number of substrings in at least one of them, so probing the near values of every
substring finds them all. What lies within the radius is then ranked by exact distance.

Vectors are dealt into blocks by the nearest of some landmark codes, each block with its own
index. By the triangle inequality a block can hold codes within the radius only if some of its
distances to the landmark come near the query's own, so a query visits just those blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored

SAMPLE_ROWS = 4_000
ROTATIONS = 4
BLOCK_ROWS = 100_000
QUERY_ROWS = 2_000
NEAREST = 10
RING = 16  # bits of distance to a landmark that count as one ring of its block
RECALL = 0.98  # share of a sample's true neighbours that the radius must take in


@dataclass(frozen=True)
class Codes:
    """Centre and rotations that make codes, and the Hamming radius to search."""

    centre: np.ndarray
    rotations: np.ndarray  # dimensions x bits
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        bits = (vectors - self.centre) @ self.rotations > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 16))), axis=1).view(np.uint16)


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits between codes."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def learn_codes(sample: np.ndarray, rotations: int = ROTATIONS, nearest: int = NEAREST, recall: float = RECALL) -> Codes:
    """Learn rotations by alternating between the codes of the sample and the turn that fits them
    best, and the radius from the distances between codes of true neighbours in the sample."""
    centre = sample.mean(axis=0)
    x, random, turns = sample - centre, np.random.default_rng(5), []
    for _ in range(rotations):
        turn = np.linalg.qr(random.normal(size=(x.shape[1], x.shape[1])))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(x.T @ np.where(x @ turn > 0, 1.0, -1.0), full_matrices=False)
            turn = left @ right
        turns.append(turn)
    codes = Codes(centre, np.hstack(turns), 0)
    bits, asked = codes.encode(sample), sample[:200]
    distances = (asked ** 2).sum(1)[:, None] - 2 * asked @ sample.T + (sample ** 2).sum(1)
    near = np.argsort(distances, axis=1)[:, 1:nearest + 1]
    apart = hamming(bits[:len(asked), None], bits[near])
    return Codes(centre, codes.rotations, int(np.quantile(apart, recall)) if apart.size else codes.rotations.shape[1])


def _best(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, distances))[:k]


class SubstringIndex:
    """For every substring of the codes of a block, the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, starts, counts = np.unique(column[order], return_index=True, return_counts=True)
            self.tables.append((order, values, starts, counts))

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows near ``code`` in at least one substring: all within ``radius``, and others."""
        found = np.zeros(len(self.codes), dtype=bool)
        for part, (order, values, starts, counts) in zip(code, self.tables):
            near = np.bitwise_count(values ^ part) <= radius // len(self.tables)
            n = counts[near]
            found[order[np.repeat(starts[near] - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
        return np.flatnonzero(found)


def _first_copies(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows without the copies of a vector beyond its ``k + 1`` smallest ids. As ties go to smaller
    ids, and a query leaves out one id at most, no answer holds the others."""
    kept, holders = [], {}
    for i in np.argsort(ids, kind="stable"):
        smaller = holders.setdefault(vectors[i].tobytes(), [])
        if not smaller or smaller[-1] != ids[i]:
            if len(smaller) > k:
                continue
            smaller.append(ids[i])
        kept.append(i)
    return np.array(kept)


def search_block(queries: np.ndarray, query_ids: np.ndarray, home: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: Codes, k: int):
    """The nearest ``k`` of ``vectors`` found for each query: query ids, ids and distances.

    Where ``home`` holds, a query gets ``k`` neighbours even if fewer lie within the radius.
    """
    kept = _first_copies(vectors, ids, k)
    vectors, ids = vectors[kept], ids[kept]
    index, out = SubstringIndex(codes.encode(vectors)), []
    for query, query_id, at_home, code in zip(queries, query_ids, home, codes.encode(queries)):
        near = index.probe(code, codes.radius)
        near = near[(hamming(index.codes[near], code) <= codes.radius) & (ids[near] != query_id)]
        if at_home and len(near) < k:
            others = np.flatnonzero(ids != query_id)
            near = others[np.argsort(hamming(index.codes[others], code), kind="stable")[:10 * k]]
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = _best(distance, ids[near], k)
        out.append((np.full(len(best), query_id), ids[near][best], distance[best]))
    return [np.concatenate(column) for column in zip(*out)]


@dataclass(frozen=True)
class Landmarks:
    """Codes that blocks gather around, and how many vectors each ring of each block holds."""

    codes: np.ndarray
    rings: np.ndarray | None = None  # landmarks x rings

    def nearest(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block and the ring of every code."""
        block, apart = np.zeros(len(codes), dtype=np.int32), np.full(len(codes), 1 << 30)
        for i, landmark in enumerate(self.codes):
            distance = hamming(codes, landmark)
            block[distance < apart] = i
            apart = np.minimum(apart, distance)
        return block, (apart // RING).astype(np.int32)

    def visits(self, code: np.ndarray, radius: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Blocks that may hold codes within ``radius``, and for each whether it is a home block:
        one of the nearest that together hold more than ``k`` vectors."""
        distance = hamming(self.codes, code)
        low = np.arange(self.rings.shape[1]) * RING
        reached = (low <= distance[:, None] + radius) & (low + RING > distance[:, None] - radius)
        order, sizes = np.argsort(distance, kind="stable"), self.rings.sum(axis=1)
        home = np.zeros(len(distance), dtype=bool)
        home[order[:np.searchsorted(np.cumsum(sizes[order]), k, side="right") + 1]] = True
        blocks = np.flatnonzero((home | (reached & (self.rings > 0)).any(axis=1)) & (sizes > 0))
        return blocks, home[blocks]


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and Euclidean distance ``score``.

    ``vectors`` holds ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are searched
    against all others. Vectors that are NULL, zero or not finite take no part, nor do those whose
    length differs from the sample's commonest, or rows without an id. A query has fewer than ``k``
    rows only if there are no more candidates. Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("_query"))
    # A bounded sample, picked by hash, reaches the driver.
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").collect()
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions = Counter(len(r[0]) for r in sample).most_common(1)[0][0]
    learned = np.array([r[0] for r in sample if len(r[0]) == dimensions])
    codes = learn_codes(learned)
    good = good.where(F.size("embedding") == dimensions)
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-good.count() // BLOCK_ROWS))
    # At most one landmark for each row of the sample; blocks that outgrow BLOCK_ROWS are split below.
    landmarks = Landmarks(np.random.default_rng(7).permutation(np.unique(codes.encode(learned), axis=0))[:blocks])

    def matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        column = table.column("embedding")
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy().reshape(-1, dimensions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, ring = landmarks.nearest(codes.encode(matrix(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block), pa.array(ring)], [*batch.schema.names, "_block", "_ring"])

    placed = stored(good.mapInArrow(place, "vec_id long, embedding array<double>, _query boolean, _block int, _ring int"), "vector-blocks")
    rings = np.zeros((len(landmarks.codes), codes.rotations.shape[1] // RING + 2), dtype=np.int64)
    for row in placed.groupBy("_block", "_ring").count().collect():  # blocks x rings at most
        rings[row["_block"], row["_ring"]] = row["count"]
    held_by = Landmarks(landmarks.codes, rings)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = [[{"block": b, "home": h} for b, h in zip(*(x.tolist() for x in held_by.visits(code, codes.radius, k)))]
                      for code in codes.encode(matrix(batch))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(visits, pa.list_(pa.struct([("block", pa.int32()), ("home", pa.bool_())])))], ["vec_id", "embedding", "visits"])

    routed = placed.where("_query").select("vec_id", "embedding").mapInArrow(
        route, "vec_id long, embedding array<double>, visits array<struct<block int, home boolean>>")
    visiting = routed.select("vec_id", "embedding", F.explode("visits").alias("_visit")).select(
        "vec_id", "embedding", F.col("_visit.block").alias("_block"), F.col("_visit.home").alias("_home"))
    visitors = {r["_block"]: r["count"] for r in visiting.groupBy("_block").count().collect()}
    # Large blocks are split, and so are their visitors; only then does a vector go to more than one task.
    splits = F.broadcast(spark.createDataFrame(
        [(b, max(1, -(-int(size) // BLOCK_ROWS)), max(1, -(-visitors.get(b, 0) // QUERY_ROWS))) for b, size in enumerate(rings.sum(axis=1))],
        "_block int, _pieces int, _turns int"))

    def dealt(n: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    held = placed.join(splits, "_block").select("vec_id", "embedding", "_block", dealt("_pieces").alias("_piece"), every("_turns").alias("_turn"))
    visiting = visiting.join(splits, "_block").select(
        "vec_id", "embedding", "_home", "_block", every("_pieces").alias("_piece"), dealt("_turns").alias("_turn"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = search_block(matrix(left), left.column("vec_id").to_numpy(), left.column("_home").to_numpy(),
                             matrix(right), right.column("vec_id").to_numpy(), codes, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    group = ["_block", "_piece", "_turn"]
    found = visiting.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
