"""Personal data in texts: exact patterns, and credentials judged by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed patterns and
checks; what they find is always reported. Credentials such as passwords and tokens have no
fixed form. For these, every token that mixes letters and digits is a candidate on which three
labelers vote or abstain: a regular expression for its shape, a gazetteer of key names before
it, and the punctuation around it. Expectation-maximisation over all candidates estimates how
reliable each labeler is and how likely each combination of votes marks a credential. These
likelihoods train a logistic span classifier on the candidate's features, which decides.

Only counts of vote and feature combinations, of which there is a fixed number, leave the
executors; the texts are read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored

BASE_KINDS = ("email", "ip", "card", "phone")
KEY_NAMES = ("api_key", "apikey", "auth", "key", "passwd", "password", "pwd", "secret", "token")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9_-]{6,}+")
_KEY_BEFORE = re.compile(r"([A-Za-z_]+)[ \"']{0,2}[=:]?[ \"']{0,2}\Z")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each e-mail, IP, card and phone number: by kind, then start.

    Work grows in proportion to the text, whatever runs of letters or digits it holds.
    """
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = start < at and _DOMAIN.match(text, at + 1)
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    end = 0
    for run in _DIGITS.finditer(text):
        ip = run.start() >= end and _IP.match(text, run.start())
        if ip:
            end = ip.end()
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in ip.groups()):
                found.append(("ip", ip.start(), end))
    for card in _CARD.finditer(text):
        digits = card.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", card.start(), card.end()))
    for phone in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in phone.group()) <= 15:
            found.append(("phone", phone.start(), phone.end()))
    return found


def find_candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, pattern) of tokens of six or more letters and digits that no base span touches.

    ``pattern`` packs the three votes (0 no, 1 yes, 2 abstain) and three features in base 3.
    """
    found = []
    for token in _TOKEN.finditer(text):
        value, start, end = token.group(), token.start(), token.end()
        digits = sum(c.isdigit() for c in value)
        if not digits or not value.strip("0123456789_-") or any(s < end and start < e for _, s, e in taken):
            continue
        before, hexadecimal = text[max(0, start - 24):start], not value.lower().strip("0123456789abcdef")
        key = _KEY_BEFORE.search(before)
        votes = (
            1 if hexadecimal or digits >= 4 else 0,
            1 if key and key.group(1).lower() in KEY_NAMES else 2,
            1 if before.rstrip(" ")[-1:] in tuple("=:\"'") else 0,
        )
        features = (int(hexadecimal), (len(value) >= 12) + (len(value) >= 32), min(3 * digits // len(value), 2))
        pattern = 0
        for x in (*votes, *features):
            pattern = 3 * pattern + x
        found.append((start, end, pattern))
    return found


def scan_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (kind, start, end) and ``candidates`` (start, end, pattern) of every
    text, in code points with exclusive ends. A NULL text is empty."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    candidates = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.int32())]))
    digit = re.compile("[0-9]")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, more = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                busy = "@" in text or digit.search(text)
                base.append(find_patterns(text) if busy else [])
                more.append(find_candidates(text, base[-1]) if busy else [])
            named = [[dict(zip(("kind", "start", "end"), s)) for s in spans_] for spans_ in base]
            judged = [[dict(zip(("start", "end", "pattern"), s)) for s in spans_] for spans_ in more]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named, spans), pa.array(judged, candidates)], ["doc_id", "spans", "candidates"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, spans array<struct<kind string, start int, end int>>, "
              "candidates array<struct<start int, end int, pattern int>>")


def _unpack(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(5, -1, -1) % 3


def label_likelihoods(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of votes marks a credential, by expectation-maximisation.

    Labelers err independently given the truth; each has its own hit and false-alarm rate for
    the votes it casts. They start out as better than chance, which fixes the classes' meaning.
    """
    hit, alarm, prior = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2), 0.5
    cast, yes = votes < 2, votes == 1
    for _ in range(rounds):
        p = prior * np.prod(np.where(cast, np.where(yes, hit, 1 - hit), 1), axis=1)
        q = (1 - prior) * np.prod(np.where(cast, np.where(yes, alarm, 1 - alarm), 1), axis=1)
        posterior = p / (p + q)
        on, off = (posterior * counts)[:, None], ((1 - posterior) * counts)[:, None]
        # One pseudo-observation each way keeps rates away from 0 and 1.
        hit = ((on * yes).sum(0) + 0.8) / ((on * cast).sum(0) + 1)
        alarm = ((off * yes).sum(0) + 0.2) / ((off * cast).sum(0) + 1)
        prior = (on.sum() + 1) / (counts.sum() + 2)
    return posterior


def train_span_classifier(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Which of the patterns a logistic classifier, trained on the likelihoods, calls credentials."""
    unpacked = _unpack(patterns)
    target = label_likelihoods(unpacked[:, :3], counts)
    x = np.hstack([np.ones((len(patterns), 1)), *[(unpacked == v).astype(float) for v in (1, 2)]])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(curve, x.T @ (share * (target - p)) - 1e-4 * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return x @ weights > 0


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every document: the base kinds in their
    order, then credentials as kind ``secret``. Repeated rows each get their own result."""
    scanned = stored(scan_texts(documents), "text-spans")
    # A pattern is one of 3**6 numbers, so that many rows reach the driver at most.
    seen = scanned.select(F.explode("candidates.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    patterns = np.array([r["pattern"] for r in seen], dtype=np.int64)
    secret = patterns[train_span_classifier(patterns, np.array([r["count"] for r in seen], dtype=float))] if seen else patterns
    chosen = F.array(*[F.lit(int(p)) for p in secret]).cast("array<int>")
    extra = F.transform(
        F.filter("candidates", lambda c: F.array_contains(chosen, c["pattern"])),
        lambda c: F.struct(F.lit("secret").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return scanned.select("doc_id", F.concat("spans", extra).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in every document."""

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[number_of(kind) for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
