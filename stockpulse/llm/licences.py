"""Licence notices found through a positional index of rare licence words.

Every notice is a short template with a key phrase that must stand in the text word for word.
One pass over the texts keeps only the places of words that occur in templates. How many
documents hold each of these words gives their inverse document frequency, and every template
is looked up by its rarest word: wherever that stands in a text, the template is laid over the
text at the same relative position, its key phrase is verified, and the share of template
words at their places is its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored


@dataclass(frozen=True)
class Notice:
    """A licence label, words of its notice, and the phrase within them that must match."""

    label: str
    words: str
    phrase: str
    base: bool = False


NOTICES = (
    Notice("mit", "under the mit license", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", "cc by nc", base=True),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license version", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Notice("mpl-2", "subject to the terms of the mozilla public license", "mozilla public license"),
)

# Bytes of words: digits, letters and everything outside ASCII. A-Z are lowered on the way.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def notice_words(notices: tuple[Notice, ...]) -> list[str]:
    """The distinct words of all notices, in alphabetical order."""
    return sorted({w for n in notices for w in n.words.split()})


def licence_word_places(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``places`` and ``words`` (numbers in ``notice_words``)
    of every licence word in every text. A NULL text is empty."""
    numbers = {w.encode(): i for i, w in enumerate(notice_words(notices))}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, found = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").translate(_WORD_BYTES).split()
                at = [i for i, w in enumerate(words) if w in numbers]
                counts.append(len(words))
                places.append(at)
                found.append([numbers[words[i]] for i in at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.int16()))],
                ["doc_id", "n_words", "places", "words"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, places array<int>, words array<smallint>")


def inverse_frequencies(placed: DataFrame, words: int) -> np.ndarray:
    """Inverse document frequency of each of the ``words`` licence words, over all documents."""
    held = placed.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().collect()
    documents = np.zeros(words)
    for row in held:
        documents[row["word"]] = row["count"]
    return np.log((placed.count() + 1) / (documents + 1))


def match_notices(placed: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found``: one struct per place where a notice's key phrase stands.

    Each struct holds the notice's ``label``, whether it is a ``base`` phrase, the word where
    the phrase starts (from 0) and the notice's ``score``, the share of its words in place.
    """
    numbers = {w: i for i, w in enumerate(notice_words(notices))}
    rarity = inverse_frequencies(placed, len(numbers))
    index: dict[int, list[tuple]] = {}  # rarest word of a phrase -> postings
    for notice in notices:
        words, phrase = [numbers[w] for w in notice.words.split()], [numbers[w] for w in notice.phrase.split()]
        start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        anchor = max(range(len(phrase)), key=lambda i: (rarity[phrase[i]], -i))
        index.setdefault(phrase[anchor], []).append((notice.label, notice.base, anchor, phrase, start, words))

    def look_up(places: list[int], words: list[int]) -> list[dict]:
        found, at = [], None
        for place, word in zip(places, words):
            for label, base, anchor, phrase, start, template in index.get(word, ()):
                at = at or dict(zip(places, words))
                first = place - anchor
                if all(at.get(first + i) == w for i, w in enumerate(phrase)):
                    matched = sum(at.get(first - start + i) == w for i, w in enumerate(template))
                    found.append({"label": label, "base": base, "place": first, "score": matched / len(template)})
        return found

    kind = pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("place", pa.int64()), ("score", pa.float64())]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [look_up(p.as_py(), w.as_py()) for p, w in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["doc_id", "n_words", "found"])

    return placed.mapInArrow(match, "doc_id long, n_words long, found array<struct<label string, base boolean, place long, score double>>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    placed = stored(licence_word_places(read(spark, folder, "documents")), "licence-words")
    base = F.filter("found", lambda x: x["base"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return match_notices(placed).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["place"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["place"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"))
