import hashlib
import random
import re
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rookery.llm import byte_bpe, lattice_lm, license_scan, line_rules, quality_model, queries
from rookery.llm.common import read
from tests.llm.brute import LOWER, words


@pytest.fixture(scope="module")
def ranks():
    return queries.vocabulary()


def test_tokens_equal_those_of_the_library_and_decode_to_the_text(spark, odd_tables, ranks):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in read(spark, odd_tables, "documents").collect()}
    for row in queries.token_digests(spark, odd_tables).collect():
        ids = known.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.fixture(scope="module")
def known(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def merges(ranks):
    return byte_bpe.Merges(ranks)


def encoded(texts, merges):
    encoder = byte_bpe.Encoder(merges)
    read = [encoder.read(text) for text in texts]
    encoder.learn()
    return [encoder.ids(numbers).tolist() for numbers in read]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("aabe th'sll \n\t\x1c  é\U0001f600<|endoftext|>12"), st.characters(exclude_categories=["Cs"])))))
def test_any_text_is_cut_like_the_library_does(known, merges, texts):
    assert encoded(texts, merges) == [known.encode_ordinary(text) for text in texts]


def test_long_pieces(known, merges):
    texts = ["a" * 50_001, "abcab" * 9_000, "=" * 20_000, "thereinafter" * 3_000]
    assert encoded(texts, merges) == [known.encode_ordinary(text) for text in texts]


def test_a_dearer_token_may_lead_to_a_cheaper_one():
    draw = random.Random(3)
    tokens = sorted({"".join(draw.choices("abc", k=draw.randint(2, 5))) for _ in range(80)})
    draw.shuffle(tokens)
    ranks = {bytes([b]): b for b in range(256)} | {t.encode(): 256 + i for i, t in enumerate(tokens)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(draw.choices("abc", k=draw.randint(1, 60))) for _ in range(500)]
    assert encoded(texts, byte_bpe.Merges(ranks)) == [known.encode_ordinary(text) for text in texts]


def test_output_batches_hold_every_text(known, merges, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BATCH_TOKENS", 5)
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 3)
    encoder = byte_bpe.Encoder(merges)
    for texts in (["one two three four five six", "", "seven", "eight nine"], ["", "one"], []):
        out = [row for batch in encoder.batches(list(range(len(texts))), [encoder.read(t) for t in texts]) for row in batch.to_pylist()]
        assert out == [{"id": i, "ids": known.encode_ordinary(t)} for i, t in enumerate(texts)]


def _base_row(text):
    found = words(text)
    runs = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    again = {i + k for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    failed = len(found) < 10 or 100 * len(again) > 20 * len(found)
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again), failed


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_base_measures_match_a_plain_count(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in read(spark, path, "documents").collect()}
    rows = queries.quality_rules(spark, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == _base_row(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_common_lines_go_copies_stay(spark):
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(12))  # made-up text, different for each i
    notice = "Subscribe to our newsletter for more stories like this one today"
    rows = [(i, f"{own(i)}\n{notice}", "a") for i in range(30)]
    rows += [(100 + i, f"{own(1000)}\n{own(1001)}", "a") for i in range(40)]  # copies of one document
    rows += [(200 + i, f"{notice}\nx{i}", "a") for i in range(3)] + [(300, f"{own(5000)}\n{notice}", "b"), (301, None, None), (302, "", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("kept", F.lit(1))
    verdict = {r.doc_id: r.kept for r in line_rules.judge(df).collect()}
    assert {i for i, kept in verdict.items() if not kept} == {200, 201, 202, 301, 302}
    clean = {r.doc_id: r for r in line_rules.clean(df).collect()}
    assert clean[3].text == own(3) and clean[3].kept == 1
    assert clean[101].text == f"{own(1000)}\n{own(1001)}" and clean[300].text.endswith(notice)
    assert line_rules.judge(df.limit(0)).count() == 0 == line_rules.clean(df.limit(0)).count()


def test_lines_are_common_whatever_their_spacing_and_figures(spark):
    own = lambda i: " ".join(f"word{chr(97 + i)}x{chr(97 + k)}" for k in range(12))  # made-up text, different for each i
    figures = lambda i: f"{i} | {i * 7} | {i * 11}"
    rows = [(i, f"{own(i)}\nPage {i} of 400 - read more\nAll  stories\tby mail{chr(13) if i % 2 else ''}\n{figures(i)}", "a") for i in range(26)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_rules.clean(df).collect()} == {i: f"{own(i)}\n{figures(i)}" for i in range(26)}


@pytest.mark.parametrize("pages, shared", [(100, 10), (1000, 30)])
def test_lines_that_come_in_blocks_are_common(spark, pages, shared):
    block = "\n".join(f"menu{k} entry{k}" for k in range(shared))
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(12 if i % 2 else 300))  # made-up text, different for each i
    df = spark.createDataFrame([(i, f"{block}\n{own(i)}", "a") for i in range(pages)], "doc_id long, text string, source string")
    lines = line_rules._lines(df, "doc_id", "text", "source")
    assert line_rules.common_lines(lines, line_rules.MAX_DOCUMENTS).count() == shared
    clean = {r.doc_id: r.text for r in line_rules.clean(df).collect()}
    assert all(clean[i] == own(i) for i in range(0, pages, 2))


def test_licenses_are_found_however_they_are_wrapped(spark):
    grant = license_scan.TEMPLATES["mit-grant"]
    wrapped = "\n".join(" * " + " ".join(grant.upper().split()[i : i + 9]) for i in range(0, 80, 9))
    rows = [(1, "x " * 7 + "released under the mit license"), (2, wrapped), (3, "released under a different license"), (4, None), (5, ""), (6, " ".join(grant.split()[:30])), (1, "Released under the MIT License")]
    rows += [(10 + i, "y " * i + license_scan.TEMPLATES["cc-by-nc-4.0"] + " z" * (20 - i)) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit(""))
    found = [(r.doc_id, r.license, r.word) for r in license_scan.find_licenses(df).collect()]
    assert sorted(found) == [(1, "mit", 1), (1, "mit", 8), (2, "mit-grant", 1)] + [(10 + i, "cc-by-nc-4.0", i + 1) for i in range(20)]
    assert license_scan.find_licenses(df.limit(0)).count() == 0


def test_licenses_match_a_plain_search(spark, tables):
    texts = {r.doc_id: r.text for r in read(spark, tables, "documents").collect()}
    names = [n for n in license_scan.TEMPLATES if not n.endswith(("header", "grant"))]
    plain = {n: " ".join(re.findall(r"\w+", license_scan.TEMPLATES[n].lower())) for n in names}
    expected = {(i, n) for i, t in texts.items() for n in names if f" {plain[n]} " in f" {' '.join(re.findall(r'[^\W_]+', (t or '').lower()))} "}
    found = {(r.doc_id, r.license) for r in queries.license_notices(spark, tables).collect()}
    assert expected and expected == found


def test_usual_wordings_of_common_licenses(spark):
    expected = {
        "Copyright 2020 Some Name. All rights reserved.": {"all-rights-reserved"},
        "Licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        "licensed under the GNU General Public License, version 2": {"gpl-2.0"},
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or": {"gpl-2.0"},
        "This file is distributed under the GNU Lesser General Public Licence v2.1": {"lgpl-2.1"},
        "You may use it under the AGPLv3.": {"agpl-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"cc-by-sa-4.0"},
        "Text is available under CC BY 4.0": {"cc-by-4.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2.0"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": {"bsd-grant"},
        "// SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "# SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"},
        "/* SPDX-License-Identifier: MIT */": {"mit"},
        "made available under the terms of the Eclipse Public License 2.0": {"epl-2.0"},
        "All rights are reserved for members": set(),
        "The lab was run under MIT supervision": set(),
        "He studied under the MIT professor": set(),
        "under the BSD daemon's picture": set(),
    }
    df = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.find_licenses(df).collect()}
    assert found == {(i, name) for i, names in enumerate(expected.values()) for name in names}


def test_quality_of_held_out_documents(spark, tables):
    labels = {r.doc_id: r.quality for r in read(spark, tables, "labels").collect()}
    rows = queries.quality_scores(spark, tables).collect()
    held = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert all(r.held_out for r in held) and len(held) == sum(r.held_out for r in rows)
    judged = [r.predicted == labels[r.doc_id] for r in held if r.doc_id in labels]
    assert len(judged) > 50 and np.mean(judged) > 0.95


def test_quality_model_finds_an_interaction_and_survives_odd_input(spark):
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs and np.mean((model.predict(x[3000:]) >= 0.5) == y[3000:]) > 0.9
    rows = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a " * 100_000, 1), (4, "b", None)], "doc_id long, text string, quality int")
    constant = quality_model.train(rows, rows)
    assert {round(r.score, 3) for r in quality_model.score(rows, constant).collect()} == {0.8}
    assert quality_model.score(rows.limit(0), quality_model.train(rows.limit(0), rows)).count() == 0


def _base_scores(texts):
    tokens = {i: words((t or "").translate(LOWER)) + [None] for i, t in texts.items()}
    train = Counter(w for i, found in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in found)
    total, distinct = sum(train.values()), len(train)
    return {i: (len(f), sum(train[w] > 0 for w in f), total, sum(math.log10((train[w] + 1) / (total + distinct + 1)) for w in f)) for i, f in tokens.items()}


@pytest.mark.parametrize("head", [1 << 18, 50])
def test_base_scores_match_a_plain_count(spark, odd_tables, monkeypatch, head):
    monkeypatch.setattr(lattice_lm, "HEAD_WORDS", head)
    expected = _base_scores({r.doc_id: r.text for r in read(spark, odd_tables, "documents").collect()})
    rows = queries.text_likelihoods(spark, odd_tables).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert r.base_score == pytest.approx(expected[r.doc_id][3], abs=1e-6)
        assert r.score <= 0


def test_lattice_sums_over_all_segmentations():
    pieces = lattice_lm.Pieces({b" ": 0, b"a": 1, b"b": 2, b"ab": 3, b" a": 4, b" ab": 5, b"ba": 6, b"A": 7, b"a b": 8})
    assert len(pieces.log) == 8  # seven pieces, and none
    chance = dict(zip([b" ", b"a", b"b", b"ab", b" a", b" ab", b"ba"], np.exp(pieces.log)))

    def total(text):
        return sum(p * total(text[len(t) :]) for t, p in chance.items() if text.startswith(t)) if text else 1.0

    import pyarrow as pa

    found = [b"ab", b"aba", b"b", b"abababbbab", b"c"]
    scores, used = lattice_lm._score_words(pa.array(found[:4]), pieces, fit=True)
    assert np.exp(scores) == pytest.approx([total(b" " + w) for w in found[:4]])
    assert used[:7] @ [len(t) for t in chance] == pytest.approx(sum(len(w) + 1 for w in found[:4]))


def test_scores_without_training_texts_and_of_long_words(spark, ranks):
    df = spark.createDataFrame([(1, "the end"), (2, None), (3, "q" * 30_000), (1, "the end")], "doc_id long, text string")
    rows = sorted(lattice_lm.text_scores(df, ranks, F.lit(False)).collect())
    assert rows[0] == rows[1] and rows[2].score == pytest.approx(math.log10(0.5)) and -1e6 < rows[3].score < -1000
    assert lattice_lm.text_scores(df.limit(0), ranks, F.lit(True)).count() == 0
    known = sorted(lattice_lm.text_scores(df, ranks, F.lit(True)).collect())
    assert known[0].score > rows[0].score
