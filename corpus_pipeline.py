"""Prepare a corpus for training: documents in, mixed training documents out.

Each stage is a function of ``(spark, docs, data_dir)`` that returns the documents it
keeps. Stages are written as Parquet, so a later one never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.benchmark_leaks import drop_leaking_documents
from crashlens.llm.language_id import keep_identified
from crashlens.llm.line_templates import drop_template_lines
from crashlens.llm.near_duplicates import drop_near_duplicates
from crashlens.llm.source_mix import mix_sources
from crashlens.llm.tables import stored


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any recognisable language."""
    return keep_identified(docs)


def template_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop boilerplate lines."""
    return drop_template_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language identification", identified_languages),
    ("line deduplication", template_lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
