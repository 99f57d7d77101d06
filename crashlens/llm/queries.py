"""The corpus operators applied to a folder of tables.

Each function that takes ``(spark, data_dir)`` reads whole tables from
``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.benchmark_leaks import benchmark_leaks
from crashlens.llm.exact_duplicates import exact_duplicates
from crashlens.llm.importance_resampling import importance_scores
from crashlens.llm.language_id import identify_languages
from crashlens.llm.lexical_search import search
from crashlens.llm.line_templates import template_line_report
from crashlens.llm.near_duplicates import near_duplicates
from crashlens.llm.personal_data import KINDS, find_personal_data
from crashlens.llm.quality_grades import grade_documents, rated_examples
from crashlens.llm.repeated_passages import drop_repeated_passages
from crashlens.llm.reply_trees import format_reply_trees, linear_threads, read_turns, unescape
from crashlens.llm.source_mix import mix_plan
from crashlens.llm.url_filter import judge_urls

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their runs of four words."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, white space aside."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when the sources are mixed by weights 1, 2, 3 in turn."""
    plan = mix_plan(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur again."""
    left = drop_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and the number of edited words."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return template_line_report(_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_languages(docs, training=~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, and whether it is good enough to keep, learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    return grade_documents(docs, rated_examples(docs, _table(spark, data_dir, "labels")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of those spans, and all spans with disclosing words."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in (*KINDS, "general", "removed")])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of each document to the benchmark texts, and the rank of the 5% drawn by it."""
    return importance_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "blocked_probability")


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    for rows in batches:
        turns = rows["text"].map(read_turns)
        learned = pd.Series(
            ["".join(unescape(text[a:b]) for a, b in zip(starts, stops, strict=True)) for text, starts, stops in zip(rows["text"], rows["loss_starts"], rows["loss_stops"], strict=True)],
            index=rows.index, dtype=object,
        )
        yield pd.DataFrame({
            "conv_id": rows["tree_id"], "n_turns": turns.map(len), "turns_sha256": turns.map(lambda x: digest("".join(f"{role}\n{text}\n" for role, text in x))),
            "loss_chars": learned.map(len), "loss_sha256": learned.map(digest), "formatted_chars": rows["text"].map(len),
        })


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Size and digests of each conversation, read back from its formatted text and loss mask."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_reply_trees(linear_threads(conversations)).mapInPandas(_read_back, schema)
