"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual forms. A linear-chain conditional random field
over word shapes adds what they miss: numbers written one after another,
spelled-out addresses, national phone numbers. Words without a digit or an @
are never personal data by themselves, so their label is known, and a known
label cuts the chain: only the runs between them are decoded, all runs of a batch of
texts together. The patterns are written so that no text takes more
than linear time.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
#: Outside, then the first and the further words of each kind.
LABELS = 1 + 2 * len(KINDS)
#: Words of a run that see the words ahead of it.
CONTEXT_WORDS = 4
#: Characters of text whose runs are decoded together.
BATCH_CHARS = 1 << 22

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:[^\S\n]++[^\s0-9@]*+[0-9@]\S*+)*+")
_AT, _DOT = (rf"(?:\s?[\[({{]\s?{w}\s?[\])}}]\s?|\s{w}\s{more})" for w, more in (("at", r"|\s?@\s"), ("dot", r"|\.")))
_SPELLED = re.compile(rf"(?<![\w.+-])(?:[\w+-]{{1,64}}+\sdot\s){{0,3}}+[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+)++", re.I)
_WORD = re.compile(r"\S+")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    """Whether the check digit of a card number is right; other characters are skipped."""
    found = [int(c) for c in reversed(digits(text))]
    return (sum(found[::2]) + sum(2 * d - 9 * (d > 4) for d in found[1::2])) % 10 == 0


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from the @ outwards: a search from the left would try every start of a long word."""
    last = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        at = domain.end() if domain else at + 1


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind. Spans of different kinds may overlap."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    spans += [("card", m.start(), m.end()) for m in _CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19 and passes_luhn(m[0])]
    spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@lru_cache(1 << 16)
def shape(word: str) -> str:
    """Runs of letters as a, runs of digits as their length, other characters as they are."""
    word = word.lower().rstrip(".,;:!?")
    if word.count(":") > 2 and re.fullmatch("[0-9a-f:]+", word):
        return "x:x"
    word = re.sub(r"[^\W\d_]+", lambda m: m[0] if m[0] in ("at", "dot") else "a", word)
    return re.sub("[0-9]+", lambda m: str(min(len(m[0]), 19)) + "_", word)


@dataclass
class Run:
    """Neighbouring words of one line that may be personal data."""

    row: int
    words: np.ndarray  # start and end of each
    shapes: list[str]
    before: list[str]  # the last two words or bars ahead of the run


def runs(text: str, row: int = 0) -> Iterator[Run]:
    for pattern in (_SPELLED, _NUMBERS):
        for region in pattern.finditer(text):
            places = (at for m in _WORD.finditer(text, *region.span()) for at in m.span())
            words = np.fromiter(places, np.int64).reshape(-1, 2)
            before = re.findall(r"[^\W\d_]+|[|$]", text[max(0, region.start() - 30) : region.start()].lower())
            yield Run(row, words, [shape(text[a : min(b, a + 40)]) for a, b in words.tolist()], ["", "", *before][-2:])


def _shape_features(before: str, own: str, after: str) -> tuple[str, ...]:
    return ("", f"0{own}", f"-{before}", f"+{after}", f"-0{before} {own}", f"0+{own} {after}", f"-0+{before} {own} {after}")


def _neighbours(run: Run) -> Iterator[tuple[str, str, str]]:
    return zip(["<", *run.shapes], run.shapes, [*run.shapes[1:], ">"])


#: Stands for the missing context of later words; always weighs nothing.
_NONE = "none"


def _context_features(run: Run) -> tuple[str, str]:
    """Of the first words of a run only."""
    return f"b{run.before[1]}", f"c{run.before[0]}"


class Model:
    """Weights of each feature and each step from label to label."""

    def __init__(self, features: list[str]):
        self.features = {f: i for i, f in enumerate(features, 1)}
        self.weights = np.zeros((len(features) + 1, LABELS))  # row 0: unknown features
        self.steps, self.first = np.zeros((LABELS, LABELS)), np.zeros(LABELS)
        self._seen: dict[tuple[str, str, str], np.ndarray] = {}

    def _sum(self, features: tuple[str, ...]) -> np.ndarray:
        return self.weights[[self.features.get(f, 0) for f in features]].sum(0).astype(np.float32)

    def scores(self, found: list[Run]) -> np.ndarray:
        """The score of each label for every word of the runs."""
        out, at = np.empty((sum(len(r.words) for r in found), LABELS), np.float32), 0
        for run in found:
            start = at
            for key in _neighbours(run):
                if key not in self._seen:
                    if len(self._seen) >= 1 << 16:
                        self._seen.clear()
                    self._seen[key] = self._sum(_shape_features(*key))
                out[at] = self._seen[key]
                at += 1
            out[start : min(at, start + CONTEXT_WORDS)] += self._sum(_context_features(run))
        return out


def _in_step(lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The chains longest first, and the flat places of their n-th words for each n."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    return order, [starts[: np.searchsorted(-sizes, -t)] + t for t in range(sizes[0])]


def viterbi(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best labels of all chains, whose words' scores follow one another."""
    places = _in_step(lengths)[1]
    best, back = scores[places[0]] + first, np.zeros(scores.shape, np.int8)
    for at in places[1:]:
        paths = best[: len(at), :, None] + steps
        back[at] = paths.argmax(1)
        best[: len(at)] = paths.max(1) + scores[at]
    label, out = best.argmax(1), np.zeros(len(scores), np.int64)
    for at in reversed(places):
        out[at] = label[: len(at)]
        label[: len(at)] = back[at, label[: len(at)]]
    return out


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _expected(scores, lengths, steps, first) -> tuple[np.ndarray, np.ndarray]:
    """How probable each label of each word is, and the expected number of each step."""
    places = _in_step(lengths)[1]
    ahead, behind = np.zeros(scores.shape), np.zeros(scores.shape)
    ahead[places[0]] = scores[places[0]] + first
    for at in places[1:]:
        ahead[at] = _sum_exp(ahead[at - 1][:, :, None] + steps, 1) + scores[at]
    for at in reversed(places[1:]):
        behind[at - 1] = _sum_exp(steps + (scores[at] + behind[at])[:, None, :], 2)
    total = _sum_exp(ahead + behind, 1)[:, None]
    later = np.concatenate([*places[1:], np.zeros(0, np.int64)])
    pairs = ahead[later - 1][:, :, None] + steps + (scores + behind - total)[later][:, None, :]
    return np.exp(ahead + behind - total), np.exp(pairs).sum(0)


def train(examples: list[tuple[str, list[Span]]], rounds: int = 120, rate: float = 0.1, decay: float = 1e-3) -> Model:
    """Fit the field to a small table of texts with their spans (kind, start, end)."""
    found, truth, features = [], [], []
    for text, spans in examples:
        for run in runs(text):
            found.append(run)
            for i, ((a, b), key) in enumerate(zip(run.words.tolist(), _neighbours(run))):
                hit = next(((k, s) for k, s, e in spans if a < e and s < b), None)
                truth.append(0 if hit is None else 1 + 2 * KINDS.index(hit[0]) + (a > hit[1]))
                features.append(_shape_features(*key) + (_context_features(run) if i < CONTEXT_WORDS else (_NONE, _NONE)))
    model = Model(sorted({f for word in features for f in word}))
    ids = np.array([[model.features[f] for f in word] for word in features])
    lengths, truth = np.array([len(run.words) for run in found]), np.array(truth)
    starts = np.cumsum(lengths) - lengths
    later = np.setdiff1d(np.arange(len(truth)), starts)
    actual, actual_steps = np.eye(LABELS)[truth], np.zeros((LABELS, LABELS))
    np.add.at(actual_steps, (truth[later - 1], truth[later]), 1)
    parts = [model.weights, model.steps, model.first]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for n in range(1, rounds + 1):
        likely, steps = _expected(model.weights[ids].sum(1), lengths, model.steps, model.first)
        miss, by_feature = actual - likely, np.zeros_like(model.weights)
        np.add.at(by_feature, ids, miss[:, None, :])
        for part, slope, (mean, square) in zip(parts, (by_feature, actual_steps - steps, miss[starts].sum(0)), moments):
            slope = slope / len(found) - decay * part
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part += rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
        model.weights[[0, model.features[_NONE]]] = 0
    return model


def _plausible(kind: str, value: str) -> bool:
    n = len(digits(value))
    if kind == "card":
        return 12 <= n <= 19 and passes_luhn(value)
    if kind == "phone":
        return 7 <= n <= 15
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value.replace("[", "").replace("]", "")))
        except ValueError:
            return False
    return True


def learned_spans(texts: list[str], model: Model) -> list[list[Span]]:
    """Spans that the model finds in each text, without overlaps."""
    found = [run for row, text in enumerate(texts) for run in runs(text, row)]
    out: list[list[Span]] = [[] for _ in texts]
    if not found:
        return out
    labels = viterbi(model.scores(found), np.array([len(r.words) for r in found]), model.steps, model.first).tolist()
    at = 0
    for run in found:
        text, spans = texts[run.row], []
        for (start, end), label in zip(run.words.tolist(), labels[at : at + len(run.words)]):
            kind = KINDS[(label - 1) // 2] if label else None
            if kind and spans and label % 2 == 0 and spans[-1][0] == kind:
                spans[-1] = (kind, spans[-1][1], end)
            else:
                spans.append((kind, start, end))
        at += len(run.words)
        for kind, start, end in spans:
            if kind is None:
                continue
            value = text[start:end].rstrip(".,;:!?\"'>")
            end, value = start + len(value), value.lstrip("\"'<")
            start = end - len(value)
            if value and _plausible(kind, value) and all(e <= start or end <= s for _, s, e in out[run.row]):
                out[run.row].append((kind, start, end))
    return out


def find_personal_data(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in whole texts, one row per document.

    Returns the id and ``spans``, an array of ``kind, start, end, learned``: offsets in
    characters, end exclusive, by start, then kind. Spans of the fixed patterns all stay;
    learned ones are added where they overlap none of these. Null and empty
    texts have no spans; repeated rows are rows of their own, ids may be null, and
    other columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame.text]
            part = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            for _, rows in frame.groupby(part, sort=True).indices.items():
                some = [texts[i] for i in rows]
                spans = []
                for text, learned in zip(some, learned_spans(some, model)):
                    fixed = pattern_spans(text)
                    new = [s for s in learned if all(e <= s[1] or s[2] <= b for _, b, e in fixed)]
                    merged = [(*s, False) for s in fixed] + [(*s, True) for s in new]
                    merged.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                    spans.append([dict(zip(("kind", "start", "end", "learned"), s)) for s in merged])
                yield pd.DataFrame({"id": frame.id.iloc[rows], "spans": spans})

    own = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    schema = f"id {dict(own.dtypes)['id']}, spans array<struct<kind:string,start:int,end:int,learned:boolean>>"
    return own.mapInPandas(run, schema).withColumnRenamed("id", id_col)
