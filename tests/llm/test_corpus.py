import hashlib
import zlib
from base64 import b32encode

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rookery.llm import queries, shards, source_mix, warc
from rookery.llm.common import read
from rookery.sources.workspace import work_dir


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_pages_come_back_from_their_archives(spark, folder, request):
    path = request.getfixturevalue(folder)
    expected, first = {}, {}
    for r in sorted(read(spark, path, "pages").collect(), key=lambda r: r.page_id):
        data = (r.html or "").encode()
        digest = b32encode(hashlib.sha1(data).digest()).decode()
        source = first.setdefault(digest, r.page_id)
        expected[r.page_id] = (len(data), digest, *(("response", None) if source == r.page_id else ("revisit", source)))
    assert {r[0]: tuple(r)[1:] for r in queries.page_archives(spark, path).collect()} == expected


def test_long_payloads_are_chunks_with_running_digests(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    data = bytes(range(256)) * 10 + b"\r\n\r\nWARC/1.1\r\n"
    rows = spark.createDataFrame([("urn:x:1", "http://a.test/ b\r\né", data, hashlib.sha1(data).hexdigest(), None), ("urn:x:2", None, b"", hashlib.sha1(b"").hexdigest(), None)], "record_id string, url string, payload binary, sha1 string, refers_to string")
    archives = warc.write_archives(rows, work_dir(spark, "warc"))
    chunks = sorted(warc.read_chunks(archives).collect(), key=lambda r: (r.record_id, r.chunk))
    first = [r for r in chunks if r.record_id == "urn:x:1"]
    assert b"".join(r.data for r in first) == data and [r.last for r in first] == [False] * (len(first) - 1) + [True]
    assert all(r.payload_digest == b32encode(hashlib.sha1(data[: r.payload_bytes]).digest()).decode() for r in first)
    assert first[-1].payload_digest == first[-1].declared_digest and first[0].target_uri == "http://a.test/%20b%0D%0A%C3%A9"
    assert [(r.payload_bytes, r.last) for r in chunks[len(first) :]] == [(0, True)]
    assert warc.read_chunks(warc.write_archives(rows.limit(0), work_dir(spark, "warc"))).count() == 0


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, b"ab"), (2, b"ab"), (3, b"abc"), (4, b"abc")], "id long, payload binary")
    found = {r.id: r.first_id for r in warc.mark_revisits(pages, "id", "payload", min_bytes=3).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_raked_marginals_meet_their_targets():
    rng = np.random.default_rng(2)
    tokens = rng.random((4, 3, 2)) * np.array([100, 1, 1, 1])[:, None, None]
    targets = [np.full(4, 0.25), np.array([0.5, 0.3, 0.2]), np.array([0.9, 0.1])]
    raked = source_mix.rake(tokens, targets)
    for axis, target in enumerate(targets):
        assert raked.sum(tuple(a for a in range(3) if a != axis)) == pytest.approx(target, abs=1e-6)


def test_mixed_sample_has_the_target_shares(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("big").alias("source"), F.lit(5).alias("n_tokens"), F.lit(1).alias("weight"))
    mixed = source_mix.mix(rows, {"source": {"small": 1, "big": 2, "absent": 5}}, "id")
    share = {r.source: r.n / r.total for r in mixed.where("sampled").groupBy("source").agg(F.sum("n_tokens").alias("n")).crossJoin(mixed.where("sampled").agg(F.sum("n_tokens").alias("total"))).collect()}
    assert share == pytest.approx({None: 0.1, "small": 0.3, "big": 0.6}, abs=0.03)
    assert mixed.agg(F.max("probability")).first()[0] == pytest.approx(1)
    assert source_mix.mix(rows.limit(0), {"source": {"small": 1}}, "id").count() == 0


def test_rare_documents_do_not_hold_back_the_others(spark):
    n = F.col("id")
    lang = F.when((n % 2 == 0) & (n > 0), "en").otherwise("de")
    rows = spark.range(20_000).select("id", F.when(n % 2 == 0, "a").otherwise("b").alias("source"), F.when(n % 10 == 1, "en").otherwise(lang).alias("lang"), F.lit(5).alias("n_tokens"))
    mixed = source_mix.mix(rows, {"source": {"a": 1, "b": 1}, "lang": {"en": 0.55, "de": 0.45}}, "id")  # one document is "a" and "de"
    assert mixed.where("sampled").count() > 0.8 * 20_000
    scarce = rows.withColumn("source", F.when(n % 500 == 0, "rare").otherwise(F.col("source")))
    found = {r.source: r["count"] for r in source_mix.mix(scarce, {"source": {"a": 1, "b": 1, "rare": 1}}, "id").where("sampled").groupBy("source").count().collect()}
    assert found["rare"] == 40 and sum(found.values()) == pytest.approx(5000, rel=0.05) and found["a"] == pytest.approx(found["b"], rel=0.1)


def test_every_document_has_a_weight(spark, odd_tables):
    rows = queries.mixed_sources(spark, odd_tables).collect()
    assert len(rows) == read(spark, odd_tables, "documents").count()
    assert all(0 <= r.probability <= 1 and r.sampled is not None for r in rows)


def _jump(key, shards):
    at, jump = -1, 0
    while jump < shards:
        at = jump
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        jump = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.random.default_rng(4).integers(0, 1 << 63, 5000).astype(np.uint64)
    before = shards.jump_hash(keys, 8)
    assert before.tolist() == [_jump(int(k), 8) for k in keys]
    for n in range(9, 12):
        after = shards.jump_hash(keys, n)
        moved = after != before
        assert (after[moved] == n - 1).all() and moved.mean() == pytest.approx(1 / n, abs=0.02)
        before = after


def test_document_shards(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(shards, "RUN_ROWS", 10)
    texts = {r.doc_id: (r.text or "").encode() for r in read(spark, odd_tables, "documents").collect()}
    slots = {}
    rows = queries.document_shards(spark, odd_tables).collect()
    for r in rows:
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "key")
        assert r.grown_shard in (r.shard, 8)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))


def test_shards_of_null_and_repeated_keys(spark, tmp_path):
    df = spark.createDataFrame([(None, 1, 5), ("a", 1, 5), ("a", 1, 5), ("b", 2, 5)], "k string, x int, shard int")
    placed = shards.assign_shards(df, "k", 2)
    rows = placed.collect()
    assert len(rows) == 4 and len({r.shard for r in rows if r.k == "a"}) == 1
    shards.write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    assert shards.assign_shards(df.limit(0), "k", 3).count() == 0


def test_pipeline_stages_narrow_the_corpus(spark, tables):
    docs = read(spark, tables, "documents")
    labels = read(spark, tables, "labels")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
        kept = kept.cache()
        assert 0 < kept.count() < docs.count() and kept.select("doc_id").distinct().count() == kept.count()
        if name in ("quality rules", "quality classifier"):
            good = labels.where("quality = 1").join(docs, "doc_id", "left_semi")
            assert good.join(kept, "doc_id", "left_semi").count() > 0.97 * good.count()
        docs = kept
    tokens = corpus_pipeline.tokens(spark, docs, tables)
    assert tokens.count() == docs.count() and tokens.where("n_tokens != size(ids) or n_tokens = 0").isEmpty()


def test_pipeline_over_odd_documents(spark, odd_tables):
    assert corpus_pipeline.run(spark, odd_tables).count() > 0
