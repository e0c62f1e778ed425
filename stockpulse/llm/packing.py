"""Packing tokenized documents into sequences of fixed length by minimum bin slack.

Documents are tokenized where they lie, and only texts longer than a sequence are cut. What
matters for packing is how many pieces there are of each length, a table of at most as many
rows as a sequence has tokens. On it, one sequence after the other is filled: it starts with
the longest piece left, and a subset-sum dynamic program on a bit set finds the fullest
combination of the available lengths for the rest. That combination is removed as often as
the counts allow, so the work does not grow with the number of documents. Pieces of equal
length are then numbered in parallel, and each number finds its place in the plan. Pieces as
long as a sequence, which are most of a table of long texts, fill one each and stay where they are.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored

SEQUENCE_TOKENS = 2048
NUMBERING_GROUPS = 256  # for pieces of one length, at least
GROUP_ROWS = 100_000  # pieces in a group, about, at most
BYTES_AT_ONCE = 16_000_000  # text that a task takes up together
KNOWN_WORDS = 1_000_000  # words whose ids a worker remembers


class _TextIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes, each distinct word encoded once.

    The tokenizer drops white space and never joins words across it, so a text's ids are those
    of its words in turn. A word of Latin letters is one piece to the tokenizer's model and
    goes there directly; any other word takes the tokenizer's whole way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(256)) if c.isalpha()}
        self._stops = {stop: self.encode(stop) for stop in ".,"}
        self._words, self._known = pa.array([], pa.string()), []

    def encode(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _of_word(self, word: str) -> bytes:
        # After a Latin letter or digit, a full stop or comma that ends the word stands alone.
        if word[-1:] in self._stops and word[-2:-1].isalnum() and word[-2] <= "\xff":
            return self._of_word(word[:-1]) + self._stops[word[-1]]
        if word.isalpha() and len(word) <= 64:
            letters = word if word.isascii() else [self._letters.get(c, "") for c in word.lower()]
            if all(letters):
                return self._packed([t.id for t in self._model.tokenize("".join(letters))])
        return self.encode(word)

    def _of_words(self, words: pa.Array) -> list[bytes]:
        at = pc.index_in(words, value_set=self._words)
        new = words.filter(at.is_null())
        ids = [self._of_word(w) for w in new.to_pylist()]
        fresh = iter(ids)
        found = [next(fresh) if i is None else self._known[i] for i in at.to_pylist()]
        if len(self._known) + len(ids) <= KNOWN_WORDS:
            self._words, self._known = pa.concat_arrays([self._words, new]), self._known + ids
        return found

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; none for NULL."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, side="right")))
            words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts[first:last], "")))
            coded = words.flatten().dictionary_encode()
            ids = self._of_words(coded.dictionary)
            codes, bounds = coded.indices.to_numpy(), words.offsets.to_pylist()
            for a, b in zip(bounds, bounds[1:]):
                yield b"".join(map(ids.__getitem__, codes[a:b].tolist()))
            first = last


@cache
def _text_ids(path: str) -> _TextIds:
    """One encoder per worker process, which keeps known words from task to task."""
    return _TextIds(path)


def tokenize(documents: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` and ``ids``.

    A document's ids end with ``end_id``; a NULL or empty text is that id alone. Documents of
    more than ``tokens`` ids are cut into pieces of that length, the last one shorter. ``ids``
    are little-endian unsigned 32-bit integers. Repeated rows are tokenized each for itself.
    """
    end, width = np.asarray([end_id], dtype="<u4").tobytes(), 4 * tokens

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = _text_ids(tokenizer_path)
        for batch in batches:
            ids, rows, numbers, starts = [], [], [], []
            for row, data in enumerate(text_ids.of_texts(batch.column(1))):
                data += end
                for piece, at in enumerate(range(0, len(data), width)):
                    ids.append(data[at:at + width])
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(at // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, "doc_id long, piece int, start long, ids binary")


@dataclass(frozen=True)
class PackingPlan:
    """Where pieces go: for each run of equally long pieces its key, first sequence and offset."""

    keys: np.ndarray  # length * 2**40 + number of the run's first piece, ascending
    sequences: np.ndarray
    offsets: np.ndarray


def _fullest(counts: np.ndarray, room: int) -> list[int]:
    """Lengths whose sum comes as near to ``room`` as the available pieces allow, longest first."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            steps.append((length, reach))
            reach |= (reach << length) & mask
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not (before >> total) & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_packing(counts: np.ndarray, tokens: int = SEQUENCE_TOKENS) -> PackingPlan:
    """Fill sequences one combination at a time; ``counts[n]`` is the number of pieces of n tokens."""
    left, used, sequence, runs = counts.astype(np.int64).copy(), np.zeros(tokens + 1, np.int64), 0, []
    longest = tokens
    while longest > 0:
        if not left[longest]:
            longest -= 1
            continue
        left[longest] -= 1
        combination = [longest, *_fullest(left, tokens - longest)]
        left[longest] += 1
        lengths, needed = np.unique(combination, return_counts=True)
        times = int((left[lengths] // needed).min())
        offset = 0
        for length in combination:
            runs.append(((length << 40) + int(used[length]), sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times
    keys, sequences, offsets = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T
    return PackingPlan(keys, sequences, offsets)


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``; every other column is passed on.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to ``tokens``, and must be a stored
    table, which gives the same rows each time it is read. Sequences hold no gaps between pieces.
    """
    # At most ``tokens`` rows reach the driver.
    counts = np.zeros(tokens + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    counts[tokens] = 0
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, tokens))
    # No other sequence has a number below zero.
    alone = pieces.where(F.col("length") == tokens).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces, groups = pieces.where(F.col("length") < tokens), max(NUMBERING_GROUPS, -(-int(counts.max()) // GROUP_ROWS))

    # Equally long pieces are numbered within groups, then groups are strung together.
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").count().withColumn("_first", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_number", F.row_number().over(within) - 1).join(starts.drop("count"), ["length", "_group"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 40) + number.to_numpy(np.int64)
        run = np.searchsorted(plan.value.keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": plan.value.sequences[run] + key - plan.value.keys[run], "offset": plan.value.offsets[run]})

    placed = numbered.withColumn("_at", place("length", F.col("_first") + F.col("_number")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset").union(alone)


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level tokenizer in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _measured(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    return tokenize(documents, tokenizer_path).withColumn("length", (F.octet_length("ids") / 4).cast("long"))


def packed_ids(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every piece of the documents with its ``ids``, ``length`` and place in a sequence."""
    return pack(stored(_measured(documents, tokenizer_path), "token-ids"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum for each piece's ids."""
    pieces = _measured(read(spark, folder, "documents"), tokenizer_file())
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))
