"""Operators that compare rows with each other, against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from stockpulse.llm import near_duplicates, repeated_lines, source_mix, vector_search
from stockpulse.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, source string, keys int, _id int, n int"


def documents(spark, rows):
    """Documents made up for the tests, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, s, 1, 2, 3) for i, t, s in rows], DOCUMENTS)


def random_words(rnd, n):
    return [f"{rnd.choice('abcdefgh')}{rnd.randrange(5000)}" for _ in range(n)]


def test_lines_go_when_an_earlier_one_is_equal_or_one_edit_apart(spark):
    rnd, lines = random.Random(4), []
    base = [" ".join(random_words(rnd, rnd.choice((3, 8, 400)))) for _ in range(40)]
    for _ in range(300):
        line = rnd.choice(base)
        for _ in range(rnd.choice((0, 1, 1, 2))):
            at, edit = rnd.randrange(len(line)), rnd.randrange(3)
            line = line[:at] + "xyz"[edit] * (edit > 0) + line[at + (edit < 2):]
        lines.append(line)
    texts = ["\n".join(lines[i:i + 5] + [" ", "short", ""]) for i in range(0, 300, 5)]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)] + [(100, None, None), (101, "", None)])

    def close(a, b):
        """At most one inserted, removed or replaced character apart."""
        if abs(len(a) - len(b)) > 1:
            return False
        p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[p + 1:] == b[p + 1:] or a[p:] == b[p + 1:] or a[p + 1:] == b[p:]

    want, seen = set(), []
    for d, text in enumerate(texts):
        for i, line in enumerate(text.split("\n")):
            if line.strip():
                if any(close(line, s) for s in seen):
                    want.add((d, i))
                seen.append(line)
    assert {(r.doc_id, r.line_no) for r in repeated_lines.repeated_lines(docs).collect()} == want
    cleaned = repeated_lines.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        if r.doc_id >= 100:
            assert r.text == {100: None, 101: ""}[r.doc_id]
        else:
            assert r.text == "\n".join(line for i, line in enumerate(texts[r.doc_id].split("\n")) if (r.doc_id, i) not in want)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).isEmpty()


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    rnd, rows = random.Random(7), []
    for _ in range(30):
        original = random_words(rnd, 200)
        for _ in range(6):
            copy = list(original)
            for _ in range(rnd.choice((0, 1, 3, 9))):
                copy[rnd.randrange(200)] = "changed"
            rows.append(" ".join(copy))
    rows += ["", "", None, "one two", "one two", "one three", "very long " + " ".join(random_words(rnd, 30_000))]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(rows)])
    docs = docs.union(docs.where("doc_id = 3")).union(documents(spark, [(None, "no id", None)]))
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}

    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}

    sets, roots = [shingles(t) for t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            same = rows[a] == rows[b] or rows[a] and rows[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
            if same and roots[a] != roots[b]:
                low, high = sorted((roots[a], roots[b]))
                roots = [low if r == high else r for r in roots]
    assert got == dict(enumerate(roots))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*set(roots), None], key=str)
    assert near_duplicates.duplicate_classes(docs.limit(0)).isEmpty()


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(5, "first line\nsecond line", None), (5, "only here\nalso only here", None), (5, "same", None), (5, "same", None), (None, "kept", None), (6, "kept\nown words", None)]
    got = sorted((r.text for r in repeated_lines.drop_repeated_lines(documents(spark, rows)).collect()))
    assert got == sorted(["first line\nsecond line", "only here\nalso only here", "same", "same", "kept", "own words"])


def test_pairs_within_a_template_are_found(spark):
    """500 pairs on one template: partners share 82% of their shingles, all others less than 80%."""
    rnd = random.Random(9)
    template, rows = random_words(rnd, 1000), []
    for _ in range(500):
        common = random_words(rnd, 35)
        rows += [" ".join([*template, *common, *random_words(rnd, 105)]) for _ in range(2)]

    def similarity(a, b):
        a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
        return len(a & b) / len(a | b)

    assert similarity(rows[0], rows[1]) > 0.81 and similarity(rows[0], rows[2]) < 0.79
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, [(i, t, None) for i, t in enumerate(rows)])).collect()}
    assert all(c in (d, d - d % 2) for d, c in got.items())
    assert sum(got[d] == got[d + 1] for d in range(0, 1000, 2)) >= 495


def test_pairs_within_a_template_of_common_parts_are_found(spark):
    """2,000 pairs whose every shingle is common: ten sections, each ending in one of 50 phrases.

    Partners differ in three phrases; others agree in hardly any but share two thirds of their text.
    """
    rnd, rows = random.Random(5), []

    def text(phrases):
        return " ".join(" ".join([*(f"t{s}w{i}" for i in range(31)), *(f"s{s}p{p}x{i}" for i in range(3))]) for s, p in enumerate(phrases))

    for _ in range(2000):
        phrases = [rnd.randrange(50) for _ in range(10)]
        rows += [text(phrases), text([(p + 1) % 50 if s in (2, 5, 8) else p for s, p in enumerate(phrases)])]
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, [(i, t, None) for i, t in enumerate(rows)])).collect()}
    assert all(got[d] == got[d + 1] for d in range(0, 4000, 2))
    assert len(set(got.values())) > 1950


def test_every_link_in_a_large_band_is_found(spark):
    """60 documents in one band, each made of 40 common parts and some of 14 others: links equal brute force."""
    rnd = random.Random(4)
    parts = [" ".join(random_words(rnd, 12)) for _ in range(54)]
    rows = [" ".join(parts[:40] + [p for p in parts[40:] if rnd.random() < 0.5]) for _ in range(60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (r.split() for r in rows)]
    want = {(a, b) for b in range(60) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert 100 < len(want) < 1700
    shared = spark.createDataFrame([(i, 1, 60) for i in range(60)], "id long, key long, n long")
    alone = spark.createDataFrame([], "id long, root long")
    found = near_duplicates.overlooked_links(shared, alone, documents(spark, [(i, t, None) for i, t in enumerate(rows)]))
    assert {tuple(r) for r in found.collect()} == want


def test_bitmap_passes_every_wanted_row_and_few_others(spark):
    rows = spark.range(-1000, 50_000).selectExpr("id AS doc_id", "'x' AS text").union(spark.sql("SELECT NULL, 'x'"))
    wanted = spark.range(-994, 50_000, 7).selectExpr("id AS doc_id")
    passed = near_duplicates.likely_rows(rows, wanted)
    assert passed.columns == rows.columns
    assert passed.join(wanted, "doc_id").count() == wanted.count()
    assert passed.count() < 1.05 * wanted.count()
    assert near_duplicates.likely_rows(rows, wanted.limit(0)).isEmpty()


def test_signatures_estimate_probability_jaccard():
    # Weights 3:1 against 1:1 on two shingles, one more on each side.
    a, b = {1: 3, 2: 1, 3: 1}, {1: 1, 2: 1, 4: 2}
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a | b) for i in a.keys() & b.keys())
    random_bits = np.random.default_rng(1).integers(1, 1 << 63, 5, dtype=np.uint64)
    held = [[random_bits[i] for i, n in d.items() for _ in range(n)] for d in (a, b)]
    found = near_duplicates.signatures(np.array(held[0] + held[1]), np.repeat([0, 1], [len(held[0]), len(held[1])]), 2, 20_000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.02


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}}


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * int(rnd.expovariate(0.01)), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = documents(spark, [*rows, (3000, None, "a"), (3001, "", "empty")])
    sized = docs.select("doc_id", "source", source_mix.text_size(F.col("text")).alias("size"))
    targets = {r.source: r for r in source_mix.source_targets(sized).collect()}
    assert abs(sum(t.target for t in targets.values()) - sum(t.source_size for t in targets.values())) < 1
    assert all(t.target <= 3 * t.source_size for t in targets.values())
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(source_mix.text_size(F.col("text"))).alias("n")).collect()}
    for source, t in targets.items():
        assert abs(taken.get(source, 0) - t.target) <= max(0.01 * t.target, 2)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in source_mix.mix_documents(docs.repartition(3)).collect())
    assert source_mix.mix_documents(docs.limit(0)).isEmpty()


def test_search_finds_nearly_all_true_neighbours(spark):
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(size=(3000, 32))
    vectors[500:700] = vectors[500]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [None] * 32), (5003, [float("nan")] * 32), (5004, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), distance))[:10].tolist()) & set(got[q]))
    assert len(got) == 30 and hits >= 0.9 * 300
    assert got[500] == list(range(501, 511))
    longer = spark.createDataFrame([(9000, [1.0] * 33)], table.schema)
    assert vector_search.nearest_neighbours(table.where("vec_id < 1000").union(longer), F.col("vec_id") % 100 == 0).count() == 100
    few = vector_search.nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0)
    assert few.count() == 3 and vector_search.nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_clustered_vectors_are_searched_near_the_query_only(spark):
    """60 clusters of 100 vectors and one vector held by 600 rows; true neighbours lie in the same cluster."""
    rnd = np.random.default_rng(8)
    vectors = np.repeat(rnd.normal(size=(60, 32)), 100, axis=0) + 0.15 * rnd.normal(size=(6000, 32))
    vectors[::10] = vectors[0]
    codes = vector_search.learn_codes(vectors[rnd.permutation(6000)[:2000]])
    bits = codes.encode(vectors)
    index = vector_search.SubstringIndex(bits)
    asked = range(5, 6000, 100)
    assert np.mean([len(index.probe(bits[q], codes.radius)) for q in asked]) < 0.1 * 6000
    landmarks = vector_search.Landmarks(np.unique(bits[::97], axis=0))
    block, ring = landmarks.nearest(bits)
    rings = np.zeros((len(landmarks.codes), ring.max() + 1), dtype=int)
    np.add.at(rings, (block, ring), 1)
    held_by, visited = vector_search.Landmarks(landmarks.codes, rings), []
    for q in asked:
        blocks = held_by.visits(bits[q], codes.radius, 10)[0]
        assert set(block[vector_search.hamming(bits, bits[q]) <= codes.radius]) <= set(blocks)
        visited.append(rings[blocks].sum())
    assert np.mean(visited) < 0.25 * 6000

    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 5).union(
        vector_search.nearest_neighbours(table, F.col("vec_id") == 600)).collect()
    hits = 0
    for q in (*asked, 600):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        want = np.lexsort((np.arange(6000), distance))[:10].tolist()
        assert len(got) == 10 and (q != 600 or got == want)
        hits += len(set(got) & set(want))
    assert hits >= 0.9 * 610
