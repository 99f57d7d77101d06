"""Drop boilerplate lines by the templates that they share across documents.

Lines are parsed as in a fixed-depth log tree: by their number of words and
their leading words. The words after those are cut into ``PARTS`` stretches, of
which one may vary, and words with a digit count as a variable field anywhere.
Each line so yields its own template and those with one stretch left
open. A template found in many documents marks the lines that fit it. Lines of a few words
and lines that are mostly numbers are their own template, word for word, so that the
differing rows of a table stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.key_filter import KeyFilter
from crashlens.llm.tables import stored
from crashlens.llm.words import Words, mix, span_hashes, word_blocks

#: Words at the head of a line that always belong to its template, and stretches of the rest.
LEADING, PARTS = 3, 4
#: Shorter lines, and those mostly of numbers, have a template of their exact words; from the second length on, one stretch may vary.
MIN_FIELD_WORDS, MIN_OPEN_WORDS = 4, LEADING + PARTS
_FIELD = np.uint64(0x5851F42D4C957F2D)


def line_templates(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, line number and template key of every template of every line of a block."""
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.starts)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    begins = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (text[1:] != text[:-1])])) if len(line) else line
    counts = np.diff(np.append(begins, len(line)))
    digits = np.concatenate([[0], np.cumsum((words.data >= 48) & (words.data <= 57))])
    varies = digits[words.ends] > digits[words.starts]
    fields = np.where(varies, _FIELD, words.hashes)

    n_varying = np.diff(np.concatenate([[0], np.cumsum(varies)])[np.append(begins, len(line))])
    exact = (counts < MIN_FIELD_WORDS) | (2 * n_varying > counts)
    fields = np.where(np.repeat(exact, counts), words.hashes, fields)
    edges = [begins + np.minimum(LEADING, counts) + np.maximum(counts - LEADING, 0) * part // PARTS for part in range(PARTS + 1)]
    head = mix(span_hashes(fields, begins, edges[0]) + counts.astype(np.uint64))
    parts = [mix(span_hashes(fields, edges[p], edges[p + 1]) + np.uint64(p)) for p in range(PARTS)]
    whole = head + sum(parts[1:], parts[0])
    keys, places = [mix(whole)], [np.arange(len(begins))]
    open_to = np.flatnonzero((counts >= MIN_OPEN_WORDS) & ~exact)
    for p in range(PARTS):
        keys.append(mix((whole - parts[p])[open_to] + np.uint64(p + 1)))
        places.append(open_to)
    at = begins[np.concatenate(places)]
    return text[at], line[at], np.concatenate(keys)


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch["text"]):
            text, _, keys = line_templates(words)
            order = np.lexsort((keys, text))
            text, keys = text[order], keys[order]
            new = np.concatenate([[True], (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])]) if len(keys) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64))], names=["template"])


def _recurring(common: KeyFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"]):
                text, line, keys = line_templates(words)
                keep = common.may_hold(keys)
                text, line = text[keep], line[keep]
                breaks = np.flatnonzero(words.data == 10)
                starts, ends = np.concatenate([[0], breaks + 1]), np.append(breaks, len(words.data))
                size = np.minimum(ends[line], words.bounds[text + 1]) - np.maximum(starts[line], words.bounds[text])
                share = size / (words.bounds[text + 1] - words.bounds[text])
                before = np.searchsorted(breaks, words.bounds[text])
                own = [batch[c][words.rows].take(pa.array(text)) for c in ("doc_id", "content")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(line - before), pa.array(share), pa.array(keys[keep].view(np.int64))], names=["doc_id", "content", "line", "share", "template"])

    return run


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, dropped = [], []
        for text, lines in zip(batch["text"], batch["lines"], strict=True):
            text, drop = text.as_py(), set(lines.as_py() or ())
            if drop:
                text = "\n".join([x for i, x in enumerate(text.split("\n")) if i not in drop])
            texts.append(text)
            dropped.append(len(drop))
        yield pa.RecordBatch.from_arrays([batch["other"], pa.array(texts, pa.string()), pa.array(dropped, pa.int64())], names=["other", "text", "lines_dropped"])


def _boilerplate_lines(docs: DataFrame, min_docs: int, copied_from: float) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and the numbers of the ``lines`` to drop."""
    source = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    counts = source.select("text").mapInArrow(_templates, "template long").groupBy("template").count()
    common = stored(counts.where(F.col("count") >= min_docs).select("template"), "line-templates")
    lines = source.mapInArrow(_recurring(KeyFilter.of(common)), "doc_id long, content long, line long, share double, template long")
    lines = stored(lines.join(common, "template"), "recurring-lines")

    document = ["doc_id", "content"]
    shares = lines.groupBy(*document, "line").agg(F.first("share").alias("share")).groupBy(*document).agg(F.sum("share").alias("shared"))
    pages = shares.where(F.col("shared") < copied_from).select(*document)
    boilerplate = lines.join(pages, document, "left_semi").select(*document, "template").distinct().groupBy("template").count()
    boilerplate = boilerplate.where(F.col("count") >= min_docs).select("template")
    return lines.join(boilerplate, "template", "left_semi").groupBy(*document).agg(F.collect_set("line").alias("lines"))


def _without_templates(docs: DataFrame, min_docs: int, copied_from: float) -> DataFrame:
    """``other`` (all columns but the text), new ``text`` and ``lines_dropped`` for each row of ``docs``."""
    other = F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in docs.columns if c != "text"])
    rows = docs.select(docs["doc_id"], F.xxhash64(docs["text"]).alias("content"), other.alias("other"), docs["text"])
    rows = rows.join(_boilerplate_lines(docs, min_docs, copied_from), ["doc_id", "content"], "left").select("other", "text", "lines")
    return rows.mapInArrow(_rewrite, rows.select("other", "text", F.lit(0).cast("long").alias("lines_dropped")).schema)


def drop_template_lines(docs: DataFrame, min_docs: int = 10, copied_from: float = 0.8) -> DataFrame:
    """Documents without boilerplate: the lines whose template recurs in at least ``min_docs`` documents.

    Copies of one document share all their lines, which are no boilerplate for that. So a template only counts in
    documents of their own: those of whose text recurring lines make up less than ``copied_from``. A template
    found in enough of these goes from every document. Returns each row of ``docs`` with all its columns. Null and empty
    texts stay as they are, as do rows without a doc_id; repeated rows count as documents of
    their own for the first count and as one for the second, and an empty table gives no rows.
    """
    rows = _without_templates(docs, min_docs, copied_from)
    return rows.select(*[(F.col("text") if c == "text" else F.col("other")[c]).alias(c) for c in docs.columns])


def template_line_report(docs: DataFrame, min_docs: int = 10, copied_from: float = 0.8) -> DataFrame:
    """``doc_id``, remaining ``text`` and number of ``lines_dropped`` of each document."""
    return _without_templates(docs, min_docs, copied_from).select("other.doc_id", "text", "lines_dropped")
