"""Ranking all documents for each of many short texts by reversed lexical search.

The usual roles are swapped: the index is built over the items that ask, which are few, and the
documents stream through it. Every document's term counts are looked up in the index once and
add to the scores of the items that hold the terms. A task keeps a short list of the best
documents per item, and the lists of all tasks are merged at the end, so neither documents nor
scores are shuffled.

Scores are whole numbers, so they don't depend on the order in which terms are added up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored

BEST = 10
ITEM_BYTES = 16_000_000  # text of the items that one pass over the documents serves
SCORES_AT_ONCE = 2_000_000
# Maps a text's UTF-8 bytes to lower-case letters and digits; other ASCII characters part terms.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

# The same ranking in SQL, over the tables ``documents`` and ``benchmark``.
DOCUMENT_RANKING_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counted AS (
    SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM counted GROUP BY ALL
), totals AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, totals GROUP BY term, docs
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::BIGINT AS score
    FROM asked JOIN counted USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z lower-cased, in order."""
    return text.translate(_FOLDED).split()


@dataclass(frozen=True)
class ItemIndex:
    """For every term, by number, the items that hold it and how often."""

    items: np.ndarray  # ids, ascending
    vocabulary: dict[bytes, int]
    starts: np.ndarray  # of each term's postings, and their end
    holders: np.ndarray  # positions in ``items``
    repeats: np.ndarray


def index_items(rows: list[tuple[int, str | None]]) -> ItemIndex:
    """Index of ``(item_id, text)``; rows that share an id are one item with the terms of all."""
    items = np.array(sorted({i for i, _ in rows}), dtype=np.int64)
    place, postings = {i: p for p, i in enumerate(items.tolist())}, Counter()
    for item, text in rows:
        postings.update((term, place[item]) for term in terms((text or "").encode()))
    ordered = sorted(postings.items())
    vocabulary = {term: n for n, term in enumerate(dict.fromkeys(term for (term, _), _ in ordered))}
    numbers = np.array([vocabulary[term] for (term, _), _ in ordered], dtype=np.int64)
    return ItemIndex(
        items, vocabulary, np.searchsorted(numbers, np.arange(len(vocabulary) + 1)),
        np.array([p for (_, p), _ in ordered], dtype=np.int64), np.array([n for _, n in ordered], dtype=np.int64))


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms in the whole text) and, for terms in ``vocabulary``, ``term`` numbers and ``tf``.

    NULL and empty texts have no terms.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, bounds, found, times = [], [0], [], []
            for text in batch.column(1):
                held = terms(text.as_py() or b"")
                counts = Counter(held)
                known = counts.keys() & numbers.keys()
                sizes.append(len(held))
                found.extend(map(numbers.__getitem__, known))
                times.extend(map(counts.__getitem__, known))
                bounds.append(len(found))
            bounds = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(found, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))], ["doc_id", "n", "term", "tf"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        counted, "doc_id long, n long, term array<int>, tf array<int>")


def _expanded(index: ItemIndex, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every posting of every entry of ``term``: the entry's position and the posting's."""
    lengths = index.starts[term + 1] - index.starts[term]
    entry = np.repeat(np.arange(len(term)), lengths)
    return entry, np.arange(len(entry)) + np.repeat(index.starts[term] - (np.cumsum(lengths) - lengths), lengths)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best columns (item, score, document) of each item, best first."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def rank_counted(counted: DataFrame, index: ItemIndex, k: int = BEST) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: for each item its best ``k`` documents in every task."""
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # One row per term of the items reaches the driver.
    frequency = {r[0]: r[1] for r in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect()}
    weights = np.array([
        math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(t, 0) + 1))) for t in range(len(index.vocabulary))], dtype=np.int64)
    shared = counted.sparkSession.sparkContext.broadcast((index, weights))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        items = len(index.items)
        best, least = np.zeros((3, 0), np.int64), np.ones(items, np.int64)
        step = max(1, SCORES_AT_ONCE // max(items, 1))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            owner = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            spread = 25 + 75 * sizes * documents // total
            gain = weights[term] * (10**9 * tf // (1000 * tf + 8 * spread[owner]))
            scores = np.zeros(len(ids) * items, np.int64)
            for at in range(0, len(term), 50_000):
                entry, posting = _expanded(index, term[at:at + 50_000])
                np.add.at(scores, owner[at + entry] * items + index.holders[posting], gain[at + entry] * index.repeats[posting])
            scores = scores.reshape(len(ids), items)
            if len(ids) > k:
                least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
            document, item = np.nonzero(scores >= least)
            best = _best(np.hstack([best, [item, scores[document, item], ids[document]]]), k)
        yield pa.RecordBatch.from_arrays([pa.array(index.items[best[0]]), pa.array(best[2]), pa.array(best[1])], ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(ranked, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the ``k`` best documents of every item.

    ``documents`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``. A rare
    term counts more than a common one, its repeats ever less, and long documents are held to
    more. Only scores above 0 are returned; equal ones go by ``doc_id``. Documents without an id
    count in the statistics but are not ranked; items without an id or a term have no rows. Rows
    that repeat a ``doc_id`` are ranked each for itself, rows that repeat an ``item_id`` are one item.

    Items are served in blocks of bounded size, each with a pass over the documents.
    """
    spark = documents.sparkSession
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    ranked = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        index = index_items([tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()])
        if index.vocabulary:
            ranked = ranked.union(rank_counted(stored(count_terms(documents, index.vocabulary), "term-counts"), index, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to every benchmark item, to see where its text may have leaked."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
