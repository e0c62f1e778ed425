"""Operators on single texts, against plain Python readings of the same rules."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import licences, packing, personal_data, quality_rules, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, words string, _text string"


def documents(spark, texts):
    """Texts made up for the tests, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, "x", "y") for i, t in enumerate(texts)], DOCUMENTS)


TEXTS = [
    None, "", " \n\t", "one", "a b c a b c d", "x y\nx y\n\nx y", "#*$ |<> é" * 30, "word " * 3000,
    "a b a b a b a b", " ".join(f"w{i % 40}" for i in range(20_000)), "Under the MIT license, under  the-mit license",
]


def test_text_measures_equal_plain_counts(spark):
    for row in quality_rules.measure_texts(documents(spark, TEXTS)).collect():
        text = TEXTS[row.doc_id] or ""
        found = WORD.findall(text)
        seen, covered = collections.Counter(zip(found, found[1:], found[2:])), set()
        for i in range(len(found) - 2):
            if seen[tuple(found[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)


@pytest.mark.parametrize(("k", "n", "p"), [(0, 10, 0.05), (3, 400, 0.05), (90, 2000, 0.05), (0, 1, 0.3)])
def test_binomial_tail_is_exact(spark, k, n, p):
    from math import comb

    exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert spark.range(1).select(quality_rules.binomial_cdf(F.lit(k), F.lit(n), p)).first()[0] == pytest.approx(exact, rel=1e-8)


def test_cutoffs_spare_good_documents(spark):
    good = ["plain words without symbols " + "w%d " % i + " ".join(f"v{i}{j}" for j in range(60)) for i in range(900)]
    bad = [" ".join(f"$${i}{j}##" for j in range(60)) for i in range(200)]
    measured = quality_rules.measure_texts(documents(spark, good + bad)).cache()
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(1100)] + [(5, None)], "doc_id long, quality int")
    kept = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, labels)).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(900))
    # Without labels only the base rules decide.
    cutoffs = quality_rules.choose_cutoffs(measured, labels)
    again = quality_rules.choose_cutoffs(measured, labels.union(labels).union(labels))
    assert not cutoffs.isEmpty() and sorted(map(tuple, again.collect())) == sorted(map(tuple, cutoffs.collect()))
    unlabelled = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, labels.limit(0)))
    assert unlabelled.where("kept").count() == 1100


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "no scheme", "http://Example.COM/en/x?y=/de/", "https://www.example.com/en/", "ftp://a.b.net/es/1", "http://net/fr/",
            "http://notexample.com/en/", "x://example.com", "http://example.com/en", "http://a.net/de/\n", "http://com/#://example.net/es/"]
    rules = spark.createDataFrame([*url_rules.RULES, ("net", "/d", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, u, "h") for u in urls], "page_id long, url string, host string")
    want = [("", None), ("", None), ("example.com", "example.com/en/"), ("www.example.com", "www.example.com/en/"), ("a.b.net", "net/es/"),
            ("net", "net/fr/"), ("notexample.com", "com/"), ("example.com", None), ("example.com", "com/"), ("a.net", "net/d"), ("com", "com/")]
    got = [(r.host, r.rule) for r in url_rules.judge_urls(pages, rules).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert url_rules.judge_urls(pages.limit(0), rules).isEmpty()


def test_licences_are_found_where_their_phrase_stands(spark):
    texts = [*TEXTS, "Apache License, Version 2.0; CC BY-NC 4.0", "licensed under the GNU General Public License, version 3"]
    placed = licences.licence_word_places(documents(spark, texts))
    found = {r.doc_id: {(x.label, x.place) for x in r.found} for r in licences.match_notices(placed).collect()}
    assert found[10] == {("mit", 0), ("mit", 4)}
    assert found[11] == {("apache-2", 0), ("cc-by-nc", 5)}
    assert found[12] == {("gpl", 3)}
    assert not any(found[i] for i in range(10))


def test_personal_data_patterns_equal_plain_expressions():
    # Addresses and numbers made up for the test.
    texts = ["a@b.c_d@e.f", "x@y @z.w q@-.-", "1.2.3.4.5.6.7.8 999.1.1.1 0000255.0.0.1", "4111 1111 1111 1111-2; 4111111111111111",
             "+1 (555) 010-9999. +12 3", "9" * 30_000, "a" * 100_000 + "@", "1.1.1.1@a.b", "+" * 50 + "1234567890"]
    for text in texts[:5] + texts[7:]:
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m.group().split("."))]
        got = personal_data.find_patterns(text)
        assert [s for s in got if s[0] in ("email", "ip")] == want
    assert personal_data.find_patterns(texts[5]) == personal_data.find_patterns(texts[6]) == []
    assert ("card", 23, 39) in personal_data.find_patterns(texts[3])


def test_credentials_are_reported_and_words_are_not(spark):
    # Credentials made up for the test.
    def digest(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    texts = [f'token = "{digest(i)}" and password={digest(-i)[:20]}x' for i in range(1000, 1040)] + ["abcdefghijklmn1 chapter-seventeen-2"] * 20 + [None]
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert all(spans[i] == ["secret", "secret"] for i in range(40))
    assert not any(spans[i] for i in range(40, 61))
    short = [f'{name} = "{digest(i)[:n]}z7"' for i, (name, n) in enumerate([("password", 6), ("pwd", 5), ("secret", 9)])]
    mixed = texts + short + ["the mp3player and room12b were new"] * 20
    found = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(documents(spark, mixed)).collect()}
    assert [found[i] for i in range(61, 64)] == [1, 1, 1] and not any(found[i] for i in range(64, 84))
    assert personal_data.find_personal_data(documents(spark, [None])).first().spans == []


def test_severity_model_separates_held_out_texts(spark):
    def text(i, insults):
        return " ".join([f"word{(i * 7 + j * j) % 900:03d}x" for j in range(80)] + ["dreadful", "nasty", "vile", "awful"][:insults])

    texts = [text(i, i % 5 if i % 2 else 0) for i in range(600)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(bool(i % 2 and i % 5))) for i in range(400)] + [(0, None)], "doc_id long, toxic int")
    model = toxicity.fitted(docs, labels)
    got = {r.doc_id: r for r in toxicity.severity(docs, model).collect()}
    wrong = [i for i in range(400, 600) if got[i].toxic != bool(i % 2 and i % 5)]
    assert len(wrong) <= 4 and not got[600].toxic and not got[601].toxic
    assert got[409].severity > got[401].severity > got[400].severity
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.toxic for r in got.values())
    assert toxicity.fitted(docs, labels.limit(0)) is None
    assert toxicity.drop_toxic(docs, None).count() == len(texts)


def test_word_by_word_ids_equal_whole_texts():
    encoder = packing._TextIds(packing.tokenizer_file())
    texts = [*TEXTS, "it's. Don'T, 'tis", "Ünï. ΑΣ Σ, 第一章。", "a\x1cb \x01 \x01x", "<|endoftext|> x<|endoftext|>. e\u0301.", "İ. ½, ²."]
    texts += [f"A{chr(c)}. {chr(c)}b, 1{chr(c)}" for c in range(1, 0x3000)]
    assert [t for t, ids in zip(texts, encoder.of_texts(pa.array(texts))) if ids != encoder.encode(t or "")] == []


def test_packing_fills_sequences_without_gaps_and_gives_every_id_back(spark):
    docs = documents(spark, [*TEXTS, *[f"text number {i} " * (i % 90) for i in range(300)]])
    docs = docs.union(docs.where("doc_id = 5"))
    tokens = 256
    pieces = packing.tokenize(docs, packing.tokenizer_file(), tokens).withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    rows = packing.pack(pieces, tokens).collect()
    encoder, whole, sequences = packing._TextIds(packing.tokenizer_file()), collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        whole[r.doc_id][r.piece] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert b"".join(whole[r.doc_id][k] for k in sorted(whole[r.doc_id])) == encoder.encode(r.text or "") + b"\0\0\0\0"
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [0, *np.cumsum([n for _, n in placed])[:-1]]
        assert sum(n for _, n in placed) <= tokens
    assert len(sequences) <= -(-sum(r.length for r in rows) // tokens) + 1
    assert packing.packed_ids(docs.limit(0), packing.tokenizer_file()).isEmpty()
    assert os.path.exists(packing.tokenizer_file())
