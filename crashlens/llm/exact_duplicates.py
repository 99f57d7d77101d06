"""Exact duplicates, combined in three steps that no group of copies can overload.

Copies are merged where they are read, then within salted parts of each digest
group, then across the parts. Every step groups by the full text beside its
digest, so two texts are only ever merged when they are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the copies of one text are merged in before they meet.
SALTS = 16


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal when each run of white space counts as one space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    doc_id with that text), ``group_size``, ``kept`` and ``text_sha256`` (of the text with single
    spaces). A null text counts as empty. An empty table gives no rows; other
    columns are ignored. Should two different texts ever have one digest, the
    job fails rather than merge them.
    """
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("content"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    parts = salted.groupBy("digest", "salt", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = parts.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    groups = groups.groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts"))
    size = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest")).cast("long"))
    return texts.select("doc_id", "digest").join(groups, "digest").select(
        "doc_id", "keep_id", size.alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
