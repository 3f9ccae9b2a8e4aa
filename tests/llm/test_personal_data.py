import hashlib
import itertools
import re

import numpy as np
import pytest

from rookery.llm import personal_data, queries
from rookery.llm.common import read
from rookery.llm.personal_data_examples import labelled_texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d if d < 10 else d - 9
    return total % 10 == 0


def _plain_spans(text):
    """Left to right with the patterns as they are usually written."""
    out = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), place, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


# made-up fragments around the patterns' edges
ODD = ["a@b.c_d@e.f", "a@b@c.d", "@x.y", "a@b", "a@b..c", "1.2.3.4.5.6.7.8", "001.2.3.0255", "256.1.1.1", "1.2.3.999999", "4111 1111-1111 1111", "4111  1111",
       "41111111111111111", "+1 (212) 555-0100 ", "+12", "+1+1 234 567 890", "é", "𝒳 ", "..", "-", " ", "\n", "٣", "x%+@a-b.c-", "0000000000000"]


def test_patterns_match_their_usual_form():
    rng = np.random.default_rng(2)
    for _ in range(4000):
        text = "".join(rng.choice(ODD, size=rng.integers(1, 7)))
        assert personal_data.pattern_spans(text) == _plain_spans(text), text


@pytest.fixture(scope="module")
def model():
    return personal_data.train(labelled_texts())


def test_viterbi_and_expectations_match_all_labellings():
    rng = np.random.default_rng(1)
    n = personal_data.LABELS
    lengths = np.array([2, 1, 4, 3])
    scores, steps, first = rng.normal(size=(10, n)), rng.normal(size=(n, n)), rng.normal(size=n)
    found = personal_data.viterbi(scores, lengths, steps, first)
    likely, pairs = personal_data._expected(scores, lengths, steps, first)
    at, expected_pairs = 0, np.zeros((n, n))
    for length in lengths:
        paths = np.array(list(itertools.product(range(n), repeat=length)))
        total = first[paths[:, 0]] + scores[np.arange(at, at + length), paths].sum(1) + steps[paths[:, :-1], paths[:, 1:]].sum(1)
        assert found[at : at + length].tolist() == paths[total.argmax()].tolist()
        p = np.exp(total) / np.exp(total).sum()
        for t in range(length):
            assert np.allclose(np.bincount(paths[:, t], p, n), likely[at + t])
        for t in range(1, length):
            np.add.at(expected_pairs, (paths[:, t - 1], paths[:, t]), p)
        at += length
    assert np.allclose(pairs, expected_pairs)


def test_model_finds_held_out_spans_and_leaves_look_alikes(model):
    texts = labelled_texts(6, seed=77)
    found = personal_data.learned_spans([t for t, _ in texts], model)
    right = sum(sorted(f) == sorted(s) for f, (_, s) in zip(found, texts))
    assert right >= 0.95 * len(texts)
    assert not any(f for f, (_, s) in zip(found, texts) if not s)


def test_every_document_keeps_its_pattern_spans(spark, odd_tables):
    texts = {r.doc_id: r.text or "" for r in read(spark, odd_tables, "documents").select("doc_id", "text").collect()}
    rows = queries.personal_data_spans(spark, odd_tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        plain = _plain_spans(texts[r.doc_id])
        joined = [f"{k}:{s}:{e}" for k, s, e in plain]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in plain) for k in PLAIN]
        assert set(joined) <= set(r.spans.split(","))


def test_neighbouring_numbers_nulls_and_long_texts(spark, model):
    # made-up numbers; the fixed patterns read the phone and card number as one
    two = "reach us +1 (212) 555-0100 4111111111111111 now"
    rows = [(1, two, 0), (None, None, 0), (2, "", 0), (2, "", 0), (3, "a" * 2_000_000 + " " + "7" * 2_000_000 + " x@y.zz", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id int")
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in personal_data.find_personal_data(df, model).collect()]
    assert found[0] == (1, [("phone", 9, 26, True), ("card", 27, 43, True)])
    assert found[1:4] == [(None, []), (2, []), (2, [])] and found[4] == (3, [("email", 4_000_002, 4_000_008, False)])
    assert personal_data.find_personal_data(df.limit(0), model).count() == 0
