"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Every distinct set of word shingles gets a signature of ``CHUNKS * WIDTH``
MinHash values cut to 16 bits. Signatures are split into ``CHUNKS`` chunks. By
the pigeonhole principle, two signatures that differ in fewer than
``2 * CHUNKS`` places have a chunk with at most one difference, so each chunk
is indexed once for every place that may differ, under its other values. All
such pairs meet in a bucket. At a similarity of 0.8 a pair misses all buckets
with a probability of about 2e-6. Links are confirmed on the full sets.

Large groups of near copies would make all their pairs meet in most buckets.
So buckets return a spanning set of the pairs that their signatures allow, never
the pairs themselves. These join the documents into clusters outside which
there can be no link, and each cluster's full sets are compared once, as a
product of matrices, which again returns a spanning set of links. Buckets and
clusters beyond a size are cut into blocks that meet two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import stored
from rookery.llm.words import mix64, odd_numbers, shingles, words
from rookery.operators.graph import component_stars

CHUNKS, WIDTH = 10, 5
#: One bit of each signature value is kept in a sketch. Signatures with fewer than
#: ``2 * CHUNKS`` differences have no more than this many differing bits.
SKETCH_BITS_APART = 2 * CHUNKS - 1
#: Rows of a bucket, and documents and shingles of a cluster, in one block.
BUCKET_ROWS, CLUSTER_ROWS, CLUSTER_SHINGLES = 4096, 1000, 400_000


def _signatures(size: int):
    factors = odd_numbers(CHUNKS * WIDTH, 11)
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("sketch", pa.int64()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                flat, bounds = shingles(w, size)
                counts, keys = np.zeros(w.rows, np.int64), np.zeros((w.rows, 2), np.uint64)
                for row in range(w.rows):
                    own = np.unique(flat[bounds[row] : bounds[row + 1]])
                    counts[row] = len(own)
                    keys[row] = own.sum(), np.bitwise_xor.reduce(mix64(own + np.uint64(1))) if len(own) else 0
                values = np.zeros((w.rows, len(factors)), np.uint16)
                filled = np.flatnonzero(counts)
                if len(filled):
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(flat * factor, bounds[filled])
                        values[filled, k] = mix64(least).astype(np.uint16)
                bits = ((values & 1).astype(np.uint64) << np.arange(len(factors), dtype=np.uint64)).sum(1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(w.first_row, w.rows).cast(pa.int64()),
                        pa.array(counts),
                        pa.array(keys[:, 0].view(np.int64)),
                        pa.array(keys[:, 1].view(np.int64)),
                        pa.array(bits.view(np.int64)),
                        pa.array([v.tobytes() for v in values], pa.binary()),
                    ],
                    schema=schema,
                )

    return run


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets of each signature: every chunk without each of its places."""
    seeds = odd_numbers(CHUNKS * WIDTH, 13)
    for batch in batches:
        table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        table = table.reshape(-1, CHUNKS, WIDTH).astype(np.uint64)
        keys = np.empty((len(table), CHUNKS * WIDTH), np.uint64)
        for chunk in range(CHUNKS):
            for place in range(WIDTH):
                packed = np.zeros(len(table), np.uint64)
                for other in (x for x in range(WIDTH) if x != place):
                    packed = (packed << np.uint64(16)) | table[:, chunk, other]
                k = chunk * WIDTH + place
                keys[:, k] = mix64(packed ^ seeds[k])
        offsets = np.arange(0, keys.size + 1, CHUNKS * WIDTH, dtype=np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "n_shingles", "sketch")), lists], ["id", "n_shingles", "sketch", "keys"])


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                flat, bounds = shingles(w, size)
                sets = [np.unique(flat[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first_row, w.rows).cast(pa.int64()), lists], ["id", "shingles"])

    return run


def _complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in runs that end with a group, and the bounds of the groups."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        columns = [table[k].to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(change):
            yield table.slice(0, change[-1]), np.append(0, change)
            table = table.slice(change[-1])
        held = table
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["lo", "hi"])


def _allowed_pairs(percent: int):
    """Spanning pairs of each bucket's graph of similar sizes and signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _complete_groups(batches, ["key", "a", "b"]):
            ids, sizes, sketches = (table[c].to_numpy() for c in ("id", "n_shingles", "sketch"))

            def near(i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
                fits = 100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])
                return fits & (np.bitwise_count((sketches[i] ^ sketches[j]).view(np.uint64)) <= SKETCH_BITS_APART)

            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            first = bounds[:-1][group]
            met = near(first, np.arange(len(ids)))
            left, right = [first[met]], [np.flatnonzero(met)]
            for g in np.unique(group[~met]):  # not all are near the first: search on from those that are
                rows = np.arange(bounds[g], bounds[g + 1])
                front, away = rows[met[rows]].tolist()[1:], rows[~met[rows]]
                while len(away):
                    if not front:
                        front, away = [int(away[0])], away[1:]
                    at = front.pop()
                    hit = near(at, away)
                    right.append(away[hit])
                    left.append(np.full(len(right[-1]), at))
                    front += right[-1].tolist()
                    away = away[~hit]
            a, b = ids[np.concatenate(left)], ids[np.concatenate(right)]
            yield _edges(a[a != b], b[a != b])

    return run


def _similar_sets(flat: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose sets are similar enough, from all shared elements."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, place, counts = np.unique(flat, return_inverse=True, return_counts=True)
    column = (np.cumsum(counts > 1) - 1)[place]
    inside = (counts > 1)[place]
    row, column = row[inside], column[inside]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        table = np.zeros((len(sizes), min(4096, int(column[-1]) + 1 - start)), np.float32)
        table[row[part], column[part] - start] = 1
        shared += table @ table.T
    shared = shared.astype(np.int64)
    return np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1))


def _spanning_links(percent: int):
    """Each cluster member's smallest id over its links within a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _complete_groups(batches, ["cluster", "a", "b"]):
            ids, lists = table["id"].to_numpy(), table["shingles"].combine_chunks()
            flat, offsets = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            low = ids.copy()
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = offsets[start : end + 1]
                i, j = _similar_sets(flat[own[0] : own[-1]], own - own[0], percent)
                i, j = i + start, j + start
                while len(i) and (low[i] != low[j]).any():
                    least = np.minimum(low[i], low[j])
                    np.minimum.at(low, i, least)
                    np.minimum.at(low, j, least)
            yield _edges(low[low != ids], ids[low != ids])

    return run


def _in_blocks(rows: DataFrame, blocks: Column, *keys: str) -> DataFrame:
    """Rows dealt and sorted by ``keys, a, b`` so that any two rows of equal keys
    meet, in groups of two of ``blocks`` blocks each."""
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda x: x != own)
    pairs = F.transform(others, lambda x: F.struct(F.least(x, own).alias("a"), F.greatest(x, own).alias("b")))
    alone = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    dealt = rows.withColumn("block", F.explode(F.when(blocks > 1, pairs).otherwise(alone))).select("*", "block.a", "block.b").drop("block")
    return dealt.repartition(*keys, "a", "b").sortWithinPartitions(*keys, "a", "b")


def _blocks(share: Column) -> Column:
    return F.ceil(share).cast("int")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent``.

    Returns one row per document: the id column (bigint), ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the document itself). Case of A-Z is ignored. Texts without words
    (null included) link with nothing; a text shorter than a shingle links with
    equal texts. Equal texts are one set, compared once. Ids must be unique and
    not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(
        texts.mapInArrow(_signatures(shingle_words), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch bigint, signature binary"),
        "signatures",
    )
    filled = signed.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("id").alias("class_id")), "text-classes")
    heads = filled.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
    entries = heads.select("id", "n_shingles", "sketch", "signature").mapInArrow(
        _bucket_keys, "id bigint, n_shingles bigint, sketch bigint, keys array<bigint>"
    ).select("id", "n_shingles", "sketch", F.explode("keys").alias("key"))

    shared = stored(entries.groupBy("key").count().where("count > 1"), "buckets")
    members = entries.join(shared, "key").select("key", "id", "n_shingles", "sketch", _blocks(F.col("count") / BUCKET_ROWS).alias("blocks"))
    allowed = _in_blocks(members, F.col("blocks"), "key").mapInArrow(_allowed_pairs(percent), "lo bigint, hi bigint")
    stars = component_stars(stored(allowed.distinct(), "allowed-pairs"))
    clusters = stars.select(F.col("hi").alias("id"), F.col("lo").alias("cluster")).unionByName(stars.select(F.col("lo").alias("id"), F.col("lo").alias("cluster")).distinct())
    clusters = stored(clusters.join(heads.select("id", "n_shingles"), "id"), "clusters")
    sizes = clusters.groupBy("cluster").agg(_blocks(F.greatest(F.count(F.lit(1)) / CLUSTER_ROWS, F.sum("n_shingles") / CLUSTER_SHINGLES)).alias("blocks"))
    placed = stored(clusters.join(stored(sizes, "cluster-blocks"), "cluster").select("id", "cluster", "blocks"), "cluster-members")
    sets = texts.join(placed.select("id"), "id", "left_semi").mapInArrow(_sets(shingle_words), "id bigint, shingles array<bigint>")
    blocks = _in_blocks(sets.join(placed, "id"), F.col("blocks"), "cluster")
    links = stored(blocks.mapInArrow(_spanning_links(percent), "lo bigint, hi bigint"), "links")

    found = component_stars(links).select(F.col("hi").alias("class_id"), F.col("lo").alias("component"))
    named = stored(classes.join(found, "class_id", "left").select("set_a", "set_b", F.coalesce("component", "class_id").alias("component")), "components")
    out = signed.select("id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
