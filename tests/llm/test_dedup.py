import math
import random

import numpy as np
import pytest

from rookery.llm import queries
from rookery.llm.common import read
from rookery.llm.text_dedup import near_duplicates
from rookery.llm.vector_dedup import near_vectors
from tests.llm.brute import components, shingle_set


def _expected(texts, size):
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    ids = sorted(sets)
    holders = {}
    for i in ids:
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    pairs = {(a, b) for found in holders.values() if len(found) > 1 for k, a in enumerate(found) for b in found[k + 1 :]}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = components(ids, links)
    return {(i, len(sets[i]), found[i], found[i] == i) for i in ids}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_similar_texts_match_all_pairs(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in read(spark, path, "documents").select("doc_id", "text").collect()}
    assert {tuple(r) for r in queries.similar_texts(spark, path).collect()} == _expected(texts, 4)


@pytest.mark.parametrize("rows", [None, 20])
def test_chains_and_mutated_copies_keep_every_link(spark, monkeypatch, rows):
    if rows:
        monkeypatch.setattr("rookery.llm.text_dedup.BUCKET_ROWS", rows)
        monkeypatch.setattr("rookery.llm.text_dedup.CLUSTER_ROWS", rows)
    # made-up texts: copies that each change some words, and chains linked only from one to the next
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4, 9])):
            copy[at] = f"x{rng.random()}"
        texts[i] = " ".join(copy)
    for i in range(30):
        texts[1000 + i] = " ".join(f"c{j}" for j in range(7 * i, 7 * i + 80))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(df).collect()} == _expected(texts, 5)


def test_texts_without_words_short_texts_and_other_columns(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "One two", 0), (5, "one\ttwo", 1), (6, "two one", 1), (7, "a" * 200_000, 1), (8, "Éa b", 1), (9, "éa b", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert found == {1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 4: (1, 4, True), 5: (1, 4, False), 6: (1, 6, True), 7: (1, 7, True), 8: (1, 8, True), 9: (1, 9, True)}
    assert near_duplicates(df.limit(0)).count() == 0


def _vector_links(rows, cosine=0.98):
    usable = [(i, np.array(v, float), k) for i, v, k in rows if k is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = [
        (a, b)
        for n, (a, x, k) in enumerate(usable)
        for b, y, m in usable[n + 1 :]
        if k == m and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine
    ]
    found, counts = components([r[0] for r in rows], links), {r[0]: 0 for r in rows}
    for pair in links:
        for i in pair:
            counts[i] += 1
    return {(i, counts[i], found[i], found[i] == i) for i in counts}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_similar_vectors_match_all_pairs(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read(spark, path, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert {tuple(r) for r in queries.similar_vectors(spark, path).collect()} == _vector_links(rows)


def test_dense_cells_bad_vectors_and_other_lengths(spark, monkeypatch):
    monkeypatch.setattr("rookery.llm.vector_dedup.BLOCK_ROWS", 16)
    monkeypatch.setattr("rookery.llm.vector_dedup.ROWS_A_PIVOT", 4)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(np.append(1, rng.normal(size=5) * 0.08))], 1) for i in range(150)]
    rows += [(200 + i, [1.0, 0.0], 1) for i in range(5)] + [(300, [2.0, 0.0], 1), (301, [2.0, 0.0], None), (302, None, 1), (303, [0.0, 0.0], 1)]
    rows += [(304, [1.0, None], 1), (305, [1.0, math.inf], 1), (306, [math.nan, 1.0], 1), (307, [], 1), (308, [1e30, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in near_vectors(df).collect()} == _vector_links(rows)
    assert near_vectors(df.limit(0)).count() == 0
