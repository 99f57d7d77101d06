"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.settings import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work area and read it back.

    Later steps don't compute it again, also when executors are lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside a struct ``row`` of all columns, so that no extra column can clash."""
    return docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
