"""Remove passages that occur more than once, found on a compacted de Bruijn graph.

The edges of the graph are the runs of ``length`` consecutive words. Keeping
one row per edge would multiply the corpus, so paths are compacted first. Each
edge belongs to an anchor, the run of ``ANCHOR_WORDS`` words in it with the smallest
hash, and the consecutive edges with one anchor form a path. Equal edges have
equal anchors, which gives three cases:

* the anchor occurs once: none of its edges repeats;
* its paths are the same word sequence wherever it occurs: the path doesn't
  branch, and all its edges repeat;
* its paths differ: it branches, and its edges are compared one by one, each
  distinct path standing for all its copies.

The places of repeated paths and edges in their documents give the words to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.key_filter import KeyFilter
from crashlens.llm.tables import stored
from crashlens.llm.words import Words, span_hashes, word_blocks

ANCHOR_WORDS = 8
_PLACE = np.uint64((1 << 28) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _paths(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """Compact paths of a block: first edge, number of edges, anchor hash, hash of the whole word sequence."""
    n_edges = len(words.hashes) - length + 1
    if n_edges <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(words.hashes) - ANCHOR_WORDS + 1)
    runs = span_hashes(words.hashes, at, at + ANCHOR_WORDS)
    ranked = (runs & ~_PLACE) | at.astype(np.uint64)
    anchor = (_sliding_min(ranked, length - ANCHOR_WORDS + 1) & _PLACE).astype(np.int64)
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    whole = np.flatnonzero(np.arange(n_edges) + length <= text_end[:n_edges])
    if not len(whole):
        return whole, whole, runs[:0], runs[:0]
    anchor = anchor[whole]
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1] + 1)]))
    sizes = np.diff(np.append(begins, len(whole)))
    first = whole[begins]
    return first, sizes, runs[anchor[begins]], span_hashes(words.hashes, first, first + sizes + length - 1)


def _scan_paths(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"]):
                _, _, anchors, bodies = _paths(words, length)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(bodies.view(np.int64))], names=["anchor", "body"])

    return run


def _scan_repeated(length: int, repeated: KeyFilter, branching: KeyFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"]):
                first, sizes, anchors, bodies = _paths(words, length)
                keep = repeated.may_hold(anchors)
                first, sizes, anchors, bodies = first[keep], sizes[keep], anchors[keep], bodies[keep]
                split = np.where(branching.may_hold(anchors), sizes, 0)
                ends = np.cumsum(split)
                edges = np.repeat(first, split) + np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - split, split)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(span_hashes(words.hashes, edges, edges + length).view(np.int64))
                )
                text = np.searchsorted(words.first, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][words.rows].take(pa.array(text)), pa.array(first - words.first[text]), pa.array(sizes),
                     pa.array(anchors.view(np.int64)), pa.array(bodies.view(np.int64)), lists],
                    names=["doc_id", "start", "n_edges", "anchor", "body", "edges"],
                )

    return run


def _drop_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch["text"]):
            first, kept_texts, removed = words.first.tolist(), [], []
            for i, spans in enumerate(batch["spans"][words.rows]):
                keep = np.ones(first[i + 1] - first[i], bool)
                if spans.is_valid:
                    steps = np.zeros(len(keep) + 1, np.int64)
                    np.add.at(steps, spans.values.field("start").to_numpy(), 1)
                    np.add.at(steps, spans.values.field("stop").to_numpy(), -1)
                    keep = np.cumsum(steps[:-1]) == 0
                kept_texts.append(words.joined(keep, first[i], first[i + 1]))
                removed.append(len(keep) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][words.rows], pa.array(kept_texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )


def repeated_spans(docs: DataFrame, length: int = 35) -> DataFrame:
    """Places of repeated passages: ``doc_id`` and word positions ``start`` to ``stop`` (exclusive).

    Every word of a run of ``length`` words that also starts anywhere else, the
    same document included, lies in one of the spans. Spans of a document may overlap.
    """
    if length <= ANCHOR_WORDS:
        raise ValueError(f"length must be over {ANCHOR_WORDS} words")
    docs = docs.select("doc_id", "text")
    anchors = docs.mapInArrow(_scan_paths(length), "anchor long, body long").groupBy("anchor")
    anchors = stored(anchors.agg(F.count("*").alias("n"), (F.min("body") != F.max("body")).alias("branches")).where("n > 1"), "repeated-anchors")
    repeated, branching = KeyFilter.of(anchors.select("anchor")), KeyFilter.of(anchors.where("branches").select("anchor"))
    schema = "doc_id long, start long, n_edges long, anchor long, body long, edges array<long>"
    paths = stored(docs.mapInArrow(_scan_repeated(length, repeated, branching), schema), "repeated-paths")

    bodies = paths.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.first(F.struct("doc_id", "start", "edges")).alias("one"))
    bodies = stored(bodies, "distinct-paths")
    compact = paths.join(bodies.where("n > 1").select("anchor", "body"), ["anchor", "body"])
    compact = compact.select("doc_id", "start", (F.col("start") + F.col("n_edges") + length - 1).alias("stop"))
    edges = bodies.select("n", "one.doc_id", "one.start", F.posexplode("one.edges").alias("place", "edge"))
    again = edges.groupBy("edge").agg(F.count("*").alias("paths")).where("paths > 1").select("edge")
    single = edges.where("n = 1").join(again, "edge").select("doc_id", (F.col("start") + F.col("place")).alias("start"))
    return compact.unionByName(single.withColumn("stop", F.col("start") + length))


def drop_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Texts without the words of passages that occur more than once, first occurrences included.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` (the words kept, joined by one
    space), ``n_words`` and ``n_removed``. Passages are judged on the input, not on what is
    left. A null text has no words. Rows that repeat are repeated passages; rows
    without a doc_id keep their words. An empty table gives no rows; other columns are ignored.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_drop_spans, "doc_id long, text string, n_words long, n_removed long")
