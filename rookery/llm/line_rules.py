"""Quality rules for texts: repetition within a text, boilerplate lines across texts.

Lines are normalised (case, white space, and the numbers in lines of words) and
hashed, and for each host the distinct documents that hold a line are counted.
Lines above a limit are boilerplate and are removed; documents of which too little
is left are rejected.

Copies of one document are not distinct documents: texts with the same set of
lines count once, so a text with a thousand copies keeps its lines, for
deduplication to deal with. Texts that differ in any line are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import let

WORD_GAP = r"[\x20\x09-\x0D]"
MAX_DOCUMENTS = 20
MIN_LEFT = 0.3


def _repeated_words(words: Column, run: int = 5) -> Column:
    """Words that lie in a run of ``run`` words found at least twice in the text."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(
            F.transform(s, lambda x, k: F.when((x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.i)), lambda i: i.isNotNull()
        )
        spans = lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(run), F.coalesce(F.get(at, k + 1) - i, F.lit(run)))), F.lit(0), lambda a, b: a + b
        )
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(let(F.sort_array(let(ordered, again)), spans))

    hashes = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - run), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(run))))
    return F.when(F.size(words) < run, F.lit(0)).otherwise(let(let(F.transform(words, lambda w: F.xxhash64(w)), hashes), covered))


def base_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts within each text, and ``base_failed`` for short or repetitive ones."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(
        F.col(id_col),
        F.array_remove(F.split(text, WORD_GAP + "+"), "").alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(WORD_GAP))).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    )
    counted = parts.select(
        id_col,
        let(F.col("words"), lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated_words(w).cast("bigint").alias("again"))).alias("w"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
    )
    out = counted.select(id_col, F.col("w.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("w.again").alias("n_repeat_words"))
    return out.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _line_key(host: Column, line: Column) -> Column:
    """Equal for lines that differ in case, white space or, where they hold a word,
    in whole numbers; rows of figures alone stay apart."""
    plain = F.trim(F.regexp_replace(F.lower(line), WORD_GAP + "+", " "))
    return F.xxhash64(host, let(plain, lambda x: F.when(x.rlike(r"\p{L}{3}"), F.regexp_replace(x, r"\b[0-9]+\b", "0")).otherwise(x)))


def _lines(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Each document's lines: ``id, key, chars`` and the document's set of lines, ``lines_key``."""
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    filled = F.filter(F.split(F.col(text_col), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.col(id_col).alias("id"), F.transform(filled, lambda x: F.struct(_line_key(host, x).alias("key"), F.length(x).alias("chars"))).alias("lines"))
    rows = rows.select("id", F.xxhash64(F.array_sort(F.array_distinct("lines.key"))).alias("lines_key"), F.explode("lines").alias("line"))
    return rows.select("id", "line.key", "line.chars", "lines_key")


def common_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """Keys of lines in more than ``max_documents`` distinct documents of a host."""
    return lines.select("key", "lines_key").distinct().groupBy("key").count().where(F.col("count") > max_documents).select("key")


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """Measures and verdict of each document.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``left_share`` (of the
    characters in lines, once common lines are removed) and ``kept``: not
    ``base_failed``, and at least ``min_left`` is left. Null texts are empty and
    fail; a null host is a host of its own. Repeated rows are judged alike; other
    columns are ignored.
    """
    lines = _lines(docs, id_col, text_col, host_col)
    common = common_lines(lines, max_documents).withColumn("common", F.lit(1))
    removed = lines.join(common, "key", "left").groupBy("id").agg((F.sum(F.col("common") * F.col("chars")) / F.sum("chars")).alias("removed"))
    measured = base_measures(docs, id_col, text_col).join(removed.withColumnRenamed("id", id_col), id_col, "left")
    measured = measured.withColumn("left_share", 1 - F.coalesce("removed", F.lit(0.0))).drop("removed")
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= min_left))


def clean(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """The documents that ``judge`` keeps, all columns, without their common lines."""
    kept = judge(docs, id_col, text_col, host_col, max_documents, min_left).where("kept").select(id_col)
    lines = _lines(docs, id_col, text_col, host_col)
    common = lines.join(common_lines(lines, max_documents), "key").groupBy("id").agg(F.collect_set("key").alias("_common"))
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    rest = F.filter(F.split(F.col(text_col), "\n"), lambda x: ~F.array_contains("_common", _line_key(host, x)))
    out = docs.join(kept, id_col, "left_semi").join(common.withColumnRenamed("id", id_col), id_col, "left")
    text = F.when(F.col("_common").isNull(), F.col(text_col)).otherwise(F.array_join(rest, "\n"))
    return out.withColumn(text_col, text).select(*docs.columns)
