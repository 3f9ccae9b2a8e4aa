"""The corpus operators applied to a folder of tables, with production settings.

Each query takes ``(spark, tables_dir)``, covers its whole table and returns one
row per document, vector or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import byte_bpe, filter_audit, hard_negatives, lattice_lm, license_scan, line_rules, personal_data, personal_data_examples, quality_model, shards, source_mix, text_dedup, vector_dedup, warc
from rookery.llm.common import read
from rookery.sources.workspace import work_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Wanted shares of a training mix.
MIX_TARGETS = {
    "source": {f"src{i}": 1 / 20 for i in range(20)},
    "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2},
    "topic": {"legal": 0.02, "data": 0.08, "prose": 0.9},
}


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the byte-level vocabulary in a tokenizer folder, by default TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def _in_fold(id_col: str, folds: int, fold: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents, one row per document and licence."""
    return license_scan.find_licenses(read(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and boilerplate verdict of every document."""
    return line_rules.judge(read(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of equal label linked by a cosine of 0.98 or more."""
    return vector_dedup.near_vectors(read(spark, tables_dir, "embeddings"))


def topic(text: Column) -> Column:
    """A coarse topic: licence text, tables of figures, or prose."""
    legal = text.rlike("(?i)licen[sc]e|copyright|all rights reserved")
    return F.when(legal, "legal").when(text.rlike(r" \| .* \| |\d[\d .,:-]{8,}\d"), "data").otherwise("prose")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight in the target mix, and whether it is sampled."""
    docs = read(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"), source_mix.token_count(F.col("text")).alias("n_tokens"))
    return source_mix.mix(docs, MIX_TARGETS)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a similarity of 0.8 or more of their four-word shingles."""
    return text_dedup.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the WARC archives written from the pages say of each page."""
    pages = read(spark, tables_dir, "pages")
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    uri = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    marked = warc.mark_revisits(pages, "page_id", "payload")
    records = marked.select(uri("page_id").alias("record_id"), "url", "payload", "sha1", uri("first_id").alias("refers_to"))
    archives = warc.write_archives(records, work_dir(spark, "warc"))
    found = warc.read_chunks(archives).where("last")
    page = lambda c: F.substring_index(c, ":", -1).cast("bigint")
    revisit = F.col("record_type") == "revisit"
    return found.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("declared_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("declared_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    model = quality_model.train(docs, read(spark, tables_dir, "labels").where(~_in_fold("doc_id", 3, 1)))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", _in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of their decoding."""
    ranks = vocabulary()
    tokens = byte_bpe.decode(byte_bpe.encode(read(spark, tables_dir, "documents"), ranks), ranks)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = _in_fold("doc_id", 7, 2)
    scores = lattice_lm.text_scores(docs, vocabulary(), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of the documents, decided by their id."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = read(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shards.assign_shards(rows, "doc_id", 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint"), "grown_shard")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with noise in the labels:
    every seventh row takes the next of the ten labels."""
    rows = read(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select(F.col("vec_id").alias("id"), label.alias("label"), hard_negatives.quantised(F.col("embedding")).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order, per source."""
    return filter_audit.audit_texts(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the fixed
    patterns find, and all spans, those of the learned model included."""
    model = personal_data.train(personal_data_examples.labelled_texts())
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents"), model)
    fixed = F.filter("spans", lambda s: ~s["learned"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(fixed).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
