"""Byte-level BPE encoding and decoding with an existing vocabulary of ranks.

A text is split into pre-tokens, and each is merged on its own: always the pair
with the lowest rank, the leftmost first. A task lays all pre-tokens it meets for
the first time end to end and merges them under one queue. Waiting pairs sit in
buckets, one per rank, and a two-level bitmap over the ranks, in words of 256
bits, finds the lowest filled bucket by two find-first-set steps. Parts form a
linked list, a bucket's positions are merged together, and those that a merge has
changed since are skipped. The work per byte so does not grow with the length of
a pre-token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text, and bytes of new pre-tokens, that a task handles together.
CHUNK_CHARS, MERGED_BYTES = 24 << 20, 4 << 20
#: Pre-tokens, and tokens of theirs, that a task keeps from one chunk to the next.
KEPT_PIECES, KEPT_TOKENS = 600_000, 4_000_000
#: Tokens in an output batch, beyond which a new one begins.
BATCH_TOKENS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """A vocabulary as tables: which two tokens join to which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 2
        self.gap = self.size - 1  # joins with nothing
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        halves = ((ranks.get(t[:k]), ranks.get(t[k:]), rank) for t, rank in ranks.items() for k in range(1, len(t)))
        left, right, joined = np.array([h for h in halves if None not in h], np.int64).reshape(-1, 3).T
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.joined = np.append(keys[order], 1 << 62), np.append(joined[order], -1)

    def join(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Rank of the token that two tokens make, or -1."""
        keys = left * self.size + right
        at = self.keys.searchsorted(keys)
        return np.where(self.keys[at] == keys, self.joined[at], -1)


class RankQueue:
    """Positions that wait under a rank, taken out lowest rank first."""

    def __init__(self, size: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low = [0] * (size // 256 + 1)  # bit b of word w: rank 256 * w + b waits
        self.top = 0  # bit w: word w is not zero

    def put(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if bucket := self.buckets.get(rank):
                bucket.append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            self.low[rank >> 8] |= 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)

    def take(self) -> tuple[int, np.ndarray]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.low[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        self.low[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


def merge(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pre-tokens, one after the other, and how many each has."""
    data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
    gaps = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    token = merges.bytes[data]
    token[gaps] = merges.gap
    after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    pair = np.append(merges.join(token[:-1], token[1:]), -1)  # rank of the part at i joined with the next
    queue = RankQueue(merges.size)
    waiting = np.flatnonzero(pair >= 0)
    queue.put(pair[waiting], waiting)
    while queue.top:
        rank, at = queue.take()
        fresh = pair[at] == rank
        fresh[1:] &= at[1:] != at[:-1]
        at = at[fresh]
        if not len(at):
            continue
        all_at, second = at, after[at]
        if len(at) > 1 and (chained := second[:-1] == at[1:]).any():  # as in "aaa": every other one of a run merges
            place = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.append(False, chained), 0, place))
            free = (place - start) % 2 == 0
            at, second = at[free], second[free]
        end, left = after[second], before[at]
        beside = token[left]
        touching = np.flatnonzero(left[1:] == second[:-1]) + 1  # the part on the left merges as well
        left[touching], beside[touching] = at[touching - 1], rank
        joined = merges.join(np.append(beside, np.full(len(at), rank)), np.append(np.full(len(at), rank), token[end]))
        if len(at) > 1 and ((joined >= 0) & (joined < rank)).any():  # a merge goes before the next of this bucket
            queue.put(np.full(len(all_at) - 1, rank), all_at[1:])
            at, second, end, left, joined = at[:1], second[:1], end[:1], left[:1], joined[[0, len(at)]]
        token[at], token[second] = rank, -1
        after[at], before[end] = end, at
        pair[second] = -1
        pair[at] = joined[len(at) :]
        pair[left] = joined[: len(at)]
        changed = np.append(left, at)
        ranks = pair[changed]
        waits = ranks >= 0
        queue.put(ranks[waits], changed[waits])
    left = np.flatnonzero(token >= 0)
    counts = np.diff(np.searchsorted(left, gaps)) - 1
    return token[left[token[left] != merges.gap]], counts


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Turns texts into token ids and keeps those of the pre-tokens met so far."""

    def __init__(self, merges: Merges):
        self.merges, self.split = merges, regex.compile(SPLIT)
        self._start()

    def _start(self) -> None:
        self.numbers, self.starts, self.tokens = _Numbers(), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def read(self, text: str) -> np.ndarray:
        """The numbers of a text's pre-tokens."""
        pieces = self.split.findall(text)
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int32, len(pieces))

    def learn(self) -> None:
        """Find the tokens of all pre-tokens that were read for the first time."""
        pieces = [p.encode() for p in islice(self.numbers, len(self.starts) - 1, None)]
        own = np.array([self.merges.ranks.get(p, -1) for p in pieces], np.int64)
        cut = np.flatnonzero(own < 0)
        counts = np.ones(len(pieces), np.int64)
        group = np.cumsum([len(pieces[i]) for i in cut], dtype=np.int64) // MERGED_BYTES
        found = []
        for part in np.split(cut, np.flatnonzero(np.diff(group)) + 1) if len(cut) else ():
            tokens, counts[part] = merge([pieces[i] for i in part], self.merges)
            found.append(tokens)
        own = np.repeat(own, counts)
        own[own < 0] = np.concatenate([*found, np.zeros(0, np.int64)])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))
        self.tokens = np.append(self.tokens, own.astype(np.int32))

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """Token ids of a text, once its pre-tokens are learned."""
        starts = self.starts[numbers]
        counts = self.starts[numbers + 1] - starts
        ends = np.cumsum(counts)
        return self.tokens[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())]

    def batches(self, ids: list[pa.Scalar], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Output for texts read since the last call, in batches of bounded size."""
        self.learn()
        first, rows, held = 0, [], 0
        for end, numbers in enumerate(texts, 1):
            rows.append(self.ids(numbers))
            held += len(rows[-1])
            if held > BATCH_TOKENS or end == len(texts):
                offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[first:end], pa.int64()), lists], ["id", "ids"])
                first, rows, held = end, [], 0
        if len(self.starts) > KEPT_PIECES or len(self.tokens) > KEPT_TOKENS:
            self._start()


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column (bigint) and ``ids`` (array<int>).

    Strings of special tokens are ordinary text. Null and empty texts have no
    tokens. ``ranks`` must hold all single bytes; it is sent to each executor
    once. Repeated rows and other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        ids, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ids.append(key)
                texts.append(encoder.read(text))
                size += len(text)
                if size > CHUNK_CHARS:
                    yield from encoder.batches(ids, texts)
                    ids, texts, size = [], [], 0
        yield from encoder.batches(ids, texts)

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, "id bigint, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``tokens`` (id column and ids) with ``decoded``, the bytes that the ids stand for.

    Null ids give empty bytes; an id outside the vocabulary is an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast({i: t for t, i in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            lists = batch.column(1)
            for first in range(0, len(lists), 256):
                part = lists.slice(first, 256)
                decoded = [b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in part]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, 256), part, pa.array(decoded, pa.binary())], ["id", "ids", "decoded"])

    rows = tokens.select(F.col(id_col).cast("bigint").alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, "id bigint, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
