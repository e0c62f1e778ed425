"""Lexical ranking, fingerprint groups and centroid clusters against plain readings of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from stockpulse.llm import centroid_clusters, fingerprint_groups, text_ranking
from support import assert_rows_equal, duck_rows, scale_folder, spark_rows

DOCUMENTS = "doc_id long, text string, item_id int, n int, score string"


def made_up(spark, texts):
    """Documents made up for the tests, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, "x") for i, t in texts], DOCUMENTS)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ranking_equals_its_sql(spark, scale):
    folder = scale_folder(scale)
    got = text_ranking.benchmark_ranking(spark, folder)
    assert_rows_equal(spark_rows(got), duck_rows(text_ranking.DOCUMENT_RANKING_SQL, folder, got.columns, ("documents", "benchmark")))


def test_ranking_of_odd_texts(spark, monkeypatch):
    rnd = random.Random(3)
    texts = [(i, " ".join(rnd.choice(["Öl", "oil", "OIL", "x1", "tar-pit", "gas", "ore", "tin"]) for _ in range(rnd.randrange(1, 40)))) for i in range(300)]
    texts += [(400, None), (401, ""), (402, "-- !"), (403, "oil " * 60_000), (7, texts[7][1]), (None, "oil tin")]
    items = [(1, "oil, oil TIN"), (2, None), (3, "nowhere"), (4, "öl"), (5, "Tar"), (5, "pit gas"), (None, "oil")]
    asked = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, doc_id int")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, split(t)) for i, t in texts]
    n, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    want = set()
    for item in (1, 2, 3, 4, 5):
        terms, scores = [w for i, t in items if i == item for w in split(t)], []
        for doc, words in held:
            score = 0
            for term in terms:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in w for _, w in held) + 1)))
                score += weight * (10**9 * words.count(term) // (1000 * words.count(term) + 8 * (25 + 75 * len(words) * n // total)))
            if score and doc is not None:
                scores.append((-score, doc))
        want |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:10], 1)}
    docs = made_up(spark, texts)
    assert {tuple(r) for r in text_ranking.rank_documents(docs, asked).collect()} == want
    monkeypatch.setattr(text_ranking, "ITEM_BYTES", 10)  # several passes, small steps
    monkeypatch.setattr(text_ranking, "SCORES_AT_ONCE", 30)
    assert {tuple(r) for r in text_ranking.rank_documents(docs, asked).collect()} == want
    assert text_ranking.rank_documents(docs.limit(0), asked).isEmpty()
    assert text_ranking.rank_documents(docs, asked.limit(0)).isEmpty()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest index reachable over fingerprints at most two bits apart."""
    found, roots = np.array(prints, dtype=np.uint64), list(range(len(prints)))
    near = [np.flatnonzero(np.bitwise_count(found ^ f) <= 2).tolist() for f in found]
    for start in range(len(prints)):
        if roots[start] == start:
            reach, seen = [start], {start}
            while reach:
                for other in near[reach.pop()]:
                    if other not in seen:
                        seen.add(other)
                        reach.append(other)
                        roots[other] = start
    return roots


def test_fingerprint_groups_equal_brute_force(spark):
    rnd, texts = random.Random(5), [None, "", " \t\n", "One", "one", "two words", "ÄÖ ü ß İ", "İ ÄÖ", "long " + "tail " * 30_000]
    for _ in range(25):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.choice((4, 60, 900)))]
        for _ in range(8):
            copy = list(words)
            copy[rnd.randrange(len(copy))] = rnd.choice(["changed", "Changed", "other"])
            texts.append(rnd.choice([" ", "\n"]).join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    want = [(i, f"{p:016x}", root) for i, (p, root) in enumerate(zip(prints, plain_groups(prints)))]
    assert len({w[2] for w in want}) < len(set(prints))
    docs = made_up(spark, list(enumerate(texts)))
    got = fingerprint_groups.fingerprint_groups(docs.union(docs.where("doc_id = 20")).union(made_up(spark, [(None, "no id")])))
    assert sorted(tuple(r) for r in got.collect()) == sorted([*want, want[20]])
    assert fingerprint_groups.fingerprint_groups(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("rows", [1, 400, 10**7, 10**11])
def test_every_cut_of_the_bits_finds_all_links(spark, rows):
    """Whatever cut and thresholds a table's size leads to, no pair within two bits is lost."""
    random_numbers = np.random.default_rng(8)
    base = random_numbers.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [np.uint64(1 << int(a)) | np.uint64(1 << int(b)) for a, b in random_numbers.integers(0, 64, (60, 2))]
    prints = np.unique(np.concatenate([base, base ^ np.array(flips, dtype=np.uint64), base[:5] ^ np.uint64(7)]))
    parts = fingerprint_groups.choose_parts(prints.view(np.int64), rows)
    assert sum(threshold + 1 for _, threshold in parts) == 3
    bits = [b for group, _ in parts for b in group]
    assert len(bits) == len(set(bits))
    table = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "id long, fingerprint long")
    links = fingerprint_groups.near_links(fingerprint_groups.with_candidates(table, parts)).collect()
    roots = list(range(len(prints)))
    for a, b in links:
        roots = [min(roots[a], roots[b]) if r in (roots[a], roots[b]) else r for r in roots]
        assert any(np.bitwise_count(prints[a] ^ prints[c]) <= 2 and np.bitwise_count(prints[b] ^ prints[c]) <= 2 for c in range(len(prints)))
    assert roots == plain_groups(prints.tolist())


def test_unrelated_fingerprints_are_hardly_ever_candidates(spark):
    """What is verified grows with the links, not with the chance meetings of a larger table."""
    prints = np.unique(np.random.default_rng(3).integers(-(1 << 63), (1 << 63) - 1, 200_000))
    prints = np.concatenate([prints, prints[:20] ^ np.int64(5)])
    table = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(prints)), "fingerprint": prints}))
    parts = fingerprint_groups.choose_parts(prints[::100], len(prints))
    found = {r.id for r in fingerprint_groups.with_candidates(table, parts).collect()}
    assert {*range(20), *range(len(prints) - 20, len(prints))} <= found
    assert len(found) < 200


def plain_clusters(vectors, clusters=16, rounds=3):
    """``vectors`` maps ids to lists of whole numbers."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        held = assign()
        for n in range(len(centroids)):
            own = [vectors[i] for i in vectors if held[i][1] == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    held = assign()
    return {(i, n, d, sum(e for e, m in held.values() if m == n), sum(e for e, _ in held.values()),
             hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in held.items()}


def test_clusters_equal_brute_force(spark):
    random_numbers = np.random.default_rng(2)
    centres = random_numbers.normal(size=(6, 64)) * 3
    good = {i: (centres[i % 6] + random_numbers.normal(size=64) * 0.2).tolist() for i in range(400)}
    good |= {i: good[3] for i in range(400, 440)} | {440: [0.0] * 64, 441: [-0.001] * 64, 442: [1e5] * 64}
    odd = {500: None, 501: [], 502: [1.0] * 63, 503: [1.0] * 65, 504: [None] * 64, 505: [math.nan] * 64, 506: [math.inf] * 64, 507: [1e300] * 64, None: [1.0] * 64}
    table = spark.createDataFrame([(i, v, 1) for i, v in (good | odd).items()], "vec_id long, embedding array<double>, cluster int")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in good.items()}
    assert {tuple(r) for r in centroid_clusters.cluster_vectors(table).collect()} == plain_clusters(whole)
    few = {i: whole[i] for i in (1, 7, 400, 401)}
    assert {tuple(r) for r in centroid_clusters.cluster_vectors(table.where("vec_id in (1, 7, 400, 401)")).collect()} == plain_clusters(few)
    assert centroid_clusters.cluster_vectors(table.limit(0)).isEmpty()


def test_projection_rules_out_centroids_but_never_the_nearest():
    random_numbers = np.random.default_rng(6)
    centres = random_numbers.integers(-200, 200, (16, 64))
    vectors = centres[random_numbers.integers(0, 16, 2000)] + random_numbers.integers(-20, 20, (2000, 64))
    simplex = centroid_clusters.Simplex.over(np.vstack([centres[:8], centres[0], centres[1]]))
    assert len(simplex.pivots) == 8
    cluster, distance, compared = centroid_clusters.nearest(vectors, simplex.apexes(vectors), centres, simplex)
    exact = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 0.5 * exact.size
