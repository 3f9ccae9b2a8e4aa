"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on; ``run`` applies them in order, each over all that its predecessor kept and
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import byte_bpe, line_rules, quality_model, source_mix, text_dedup
from rookery.llm.common import read, stored
from rookery.llm.queries import MIX_TARGETS, topic, vocabulary


def rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop repetitive, short and boilerplate documents; remove boilerplate lines."""
    return line_rules.clean(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for bad ones."""
    model = quality_model.train(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    good = quality_model.score(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = text_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    marked = docs.withColumns({"topic": topic(F.col("text")), "n_tokens": source_mix.token_count(F.col("text"))})
    return source_mix.mix(marked, MIX_TARGETS).where("sampled").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, for training."""
    return byte_bpe.encode(docs, vocabulary()).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", rules),
    ("quality classifier", classifier),
    ("near duplicates", near_duplicates),
    ("source mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
