"""Draw documents so that the sample resembles a target text collection.

Runs of one to three words are hashed into buckets. A bucket that the target texts fill more than
the documents do speaks for a document, and Gumbel noise on the sum makes the highest scores a draw
without replacement by those weights.

The hash is the CRC of the run's bytes. Each distinct word of a block of texts goes into an
Aho-Corasick automaton once, between spaces, with its CRC and length. One scan of the block then gives
these of every word in order, and the CRCs of longer runs follow from those of adjacent words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import packed, stored
from crashlens.llm.terms import TermBlock, term_blocks

BUCKETS = 10_000
MAX_RUN = 3
_POLYNOMIAL = 0xEDB88320


def _over_zero_byte(crc: np.ndarray) -> np.ndarray:
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (crc & np.uint32(1)) * np.uint32(_POLYNOMIAL)
    return crc


def _look_up(tables: np.ndarray, crc: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    parts = [tables[n, k, (crc >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@cache
def _advances(level: int) -> np.ndarray:
    """Moves a CRC over 0 to 255 times ``256**level`` zero bytes, by the place and value of each of its bytes."""
    out = np.empty((256, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(1, 256):
        if level:
            below = _advances(level - 1)
            out[n] = _look_up(below, _look_up(below, out[n - 1], 255), 1)
        else:
            out[n] = _over_zero_byte(out[n - 1])
    return out


def joined_crc(crc: np.ndarray, following: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of byte strings put together, from those of both parts and the ``length`` of the second."""
    level = 0
    while length.any():
        crc = _look_up(_advances(level), crc, length & 255)
        length, level = length >> 8, level + 1
    return crc ^ following


def run_buckets(block: TermBlock, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every run of one to ``MAX_RUN`` words of a block."""
    words = list(set(block.data.split()))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    automaton = ahocorasick.Automaton()
    for i, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", i)  # one character a byte
    automaton.make_automaton()
    found = np.fromiter((i for _, i in automaton.iter(block.data.decode("latin-1"))), np.int64)
    alone = np.array([crc32(w) for w in words], np.uint32)[found]
    after_space = np.array([crc32(b" " + w) for w in words], np.uint32)[found]
    length = np.array([len(w) + 1 for w in words])[found]

    text = block.text_of
    texts, runs, crc = [text], [alone], alone
    for n in range(1, MAX_RUN):
        crc = joined_crc(crc[:-1], after_space[n:], length[n:])
        whole = text[n:] == text[:-n]
        texts.append(text[n:][whole])
        runs.append(crc[whole])
    return np.concatenate(texts), np.concatenate(runs).astype(np.int64) % buckets


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in term_blocks(batch["text"]):
                n += np.bincount(run_buckets(block, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(n[filled])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in term_blocks(batch["text"]):
                text, bucket = run_buckets(block, len(gains))
                n = len(block.bounds) - 1
                weight = np.bincount(text, gains[bucket], n).astype(np.int64)
                sizes = [np.diff(block.first), np.bincount(text, minlength=n), weight]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][block.rows], *map(pa.array, sizes)], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def _placed(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, counted from 1 in the given order. No task sees more than its own range of rows."""
    at = stored(rows.orderBy(*order).select("*", F.monotonically_increasing_id().alias("at")), "places")
    at = at.select("*", F.shiftright("at", 33).alias("part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = at.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return at.join(F.broadcast(parts), "part").withColumn("place", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1)


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Score documents by their likeness to the ``target`` texts, and draw the highest scores.

    Of the documents with at least ``min_words`` words, ``percent`` percent are drawn (rounded down).
    Returns one row per row of ``docs``: ``doc_id``, ``n_features`` (runs of words), ``weight``,
    ``score`` (weight with noise by ``seed`` and doc_id) and ``rank`` (1 for the highest score,
    NULL if not drawn). Equal scores rank by doc_id. A null or empty text has no features; a null doc_id draws
    its noise as empty text. Repeated rows rank one after another. Without target texts all buckets
    count as equally rare there. Empty ``docs`` give no rows; other columns are ignored.
    """
    have, want = _bucket_counts(docs, buckets), _bucket_counts(target, buckets)
    ratio = (want + 1.0) * (have.sum() + buckets) / ((have + 1.0) * (want.sum() + buckets))
    weighed = docs.select("doc_id", "text").mapInArrow(_weigh(np.floor(1000 * np.log(ratio))), "doc_id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((draw.cast("double") + 0.5) / 2.0**32)))
    scored = stored(weighed.select("*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("eligible")), "importance")
    drawn = percent * scored.where("eligible").count() // 100
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    placed = _placed(scored, F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The drawn documents with all their columns; see ``importance_scores`` for the settings.

    Documents without a doc_id are left out, and a doc_id that repeats is drawn with all its rows.
    """
    drawn = importance_scores(docs, target, **settings).where("rank IS NOT NULL").select("doc_id").distinct()
    return packed(docs).join(drawn, "doc_id", "left_semi").select("row.*")
