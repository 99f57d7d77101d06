"""Rank documents for search texts by shared terms, as dense matrix products.

A document's impact for a term grows with the term's rarity and frequency in it, and falls with the
document's length. Scores are sums of impacts over the terms of a search text: the product of a
matrix of term counts (search texts by terms) and one of impacts (terms by documents). Both are cut
into tiles of a fixed size. Products of doubles are exact while their sums stay below 2^53, which
is checked for each tile. Each task keeps the best documents that it has seen for each search text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.terms import term_blocks

#: Search texts, terms and documents of a tile.
TILE_ITEMS, TILE_TERMS, TILE_DOCS = 256, 4096, 512
#: Terms of search texts that are matched in one pass over the documents.
MAX_PASS_TERMS = 2_000_000
_EXACT = float(1 << 53)


@dataclass
class SearchTexts:
    """Search texts of one pass. Entry i says that text ``item[i]`` has the term ``term[i]`` ``count[i]`` times."""

    ids: list = field(default_factory=list)
    terms: dict[bytes, int] = field(default_factory=dict)
    item: list[int] = field(default_factory=list)
    term: list[int] = field(default_factory=list)
    count: list[int] = field(default_factory=list)

    def add(self, item_id: int | None, words: Counter) -> None:
        self.item += [len(self.ids)] * len(words)
        self.term += [self.terms.setdefault(w, len(self.terms)) for w in words]
        self.count += words.values()
        self.ids.append(item_id)

    def tiles(self) -> list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of search texts: the first and the one after the last, and their entries by term."""
        item, term, count = (np.array(x, np.int64) for x in (self.item, self.term, self.count))
        out = []
        for a in range(0, len(self.ids), TILE_ITEMS):
            own = slice(*np.searchsorted(item, [a, a + TILE_ITEMS]))
            order = np.argsort(term[own], kind="stable")
            out.append((a, min(a + TILE_ITEMS, len(self.ids)), item[own][order] - a, term[own][order], count[own][order]))
        return out


def _passes(items: DataFrame) -> Iterator[SearchTexts]:
    """All search texts in bounded groups; only one group is on the driver at a time."""
    group = SearchTexts()
    for row in items.select("item_id", "text").toLocalIterator():
        words = Counter(next(term_blocks(pa.array([row.text], pa.string()))).data.split())
        if group.ids and len(group.item) + len(words) > MAX_PASS_TERMS:
            yield group
            group = SearchTexts()
        group.add(row.item_id, words)
    if group.ids:
        yield group


def _term_counts(batch: pa.RecordBatch, terms: dict[bytes, int]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per tile of documents: their rows and lengths, and the document, term and frequency of each known term in them."""
    for block in term_blocks(batch["text"], TILE_DOCS):
        words = block.data.split()
        term = np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words))
        known = term >= 0
        pairs, tf = np.unique(term[known] * TILE_DOCS + block.text_of[known], return_counts=True)
        yield block.rows, np.diff(block.first), pairs % TILE_DOCS, pairs // TILE_DOCS, tf


def _count_documents(terms: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(terms) + 2, np.int64)  # at last the documents with a term, and all their terms
        for batch in batches:
            for _, lengths, _, term, _ in _term_counts(batch, terms):
                n += np.bincount(term, minlength=len(n))
                n[-2:] += np.count_nonzero(lengths), lengths.sum()
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], names=["term", "n"])

    return run


def exact_product(counts: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Integer product of two matrices of whole non-negative doubles, cut until each partial sum is exact."""
    if counts.sum(axis=1).max(initial=0) * impacts.max(initial=0) < _EXACT:
        return (counts @ impacts).astype(np.int64)
    if len(impacts) == 1:
        return counts.astype(np.int64) * impacts.astype(np.int64)
    half = len(impacts) // 2
    return exact_product(counts[:, :half], impacts[:half]) + exact_product(counts[:, half:], impacts[half:])


def _dense(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    out = np.zeros(shape)
    out[rows, columns] = values
    return out


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each item, equal ones by document."""
    order = np.lexsort((doc, -score, item))
    sorted_items = item[order]
    keep = order[np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items) < top]
    return item[keep], score[keep], doc[keep]


def _rank(texts: SearchTexts, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = texts.tiles()
        best = [(np.zeros(0, np.int64),) * 3 for _ in tiles]
        least = [np.ones(b - a, np.int64) for a, b, *_ in tiles]
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            for rows, lengths, doc, term, tf in _term_counts(batch, texts.terms):
                ids = batch["doc_id"][rows].to_numpy()
                norm = 25 + 75 * lengths * n_docs // n_terms
                impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[doc]))
                present, row = np.unique(term, return_inverse=True)
                for k, (a, b, item, own, count) in enumerate(tiles):
                    at = np.minimum(np.searchsorted(present, own), max(len(present) - 1, 0))
                    shared = present[at] == own if len(present) else np.zeros(len(own), bool)
                    item, at, count = item[shared], at[shared], count[shared]
                    score = np.zeros((b - a, len(ids)), np.int64)
                    for first in range(0, len(present), TILE_TERMS):
                        n = min(TILE_TERMS, len(present) - first)
                        x, y = slice(*np.searchsorted(at, [first, first + n])), slice(*np.searchsorted(row, [first, first + n]))
                        score += exact_product(_dense(item[x], at[x] - first, count[x], (b - a, n)), _dense(row[y] - first, doc[y], impact[y], (n, len(ids))))
                    i, d = np.nonzero(score >= least[k][:, None])
                    best[k] = _best(*map(np.concatenate, zip(best[k], (i, score[i, d], ids[d]), strict=True)), top)
                    full = np.flatnonzero(np.bincount(best[k][0], minlength=b - a) == top)
                    least[k][full] = best[k][1][np.searchsorted(best[k][0], full, "right") - 1]
        for (a, *_), (item, score, doc) in zip(tiles, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item + a, doc, score)], names=["item", "doc_id", "score"])

    return run


def _search(docs: DataFrame, texts: SearchTexts, top: int) -> DataFrame:
    spark, source = docs.sparkSession, docs.select("doc_id", "text")
    counts = source.mapInArrow(_count_documents(texts.terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = np.zeros(len(texts.terms) + 2, np.int64)
    for row in counts.collect():  # one row per term of the search texts at most
        held[row.term] = row.n
    n_docs, n_terms = held[-2:].tolist()
    weights = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * held[:-2] + 1))).astype(np.int64)
    found = source.mapInArrow(_rank(texts, weights, n_docs, max(n_terms, 1), top), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top)
    ids = spark.createDataFrame(list(enumerate(texts.ids)), "item long, item_id long")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each search text, the highest score first.

    ``items`` has ``item_id`` and ``text``; a term that a text repeats counts each time. Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Only scores above 0 are listed; equal scores rank by
    doc_id. Null and empty texts have no terms: such items find nothing and such documents are never found.
    Repeated rows of either table count one by one. Documents without a doc_id count in the term
    statistics only. An empty table on either side gives no rows; other columns are ignored.
    """
    found = [_search(docs, texts, top) for texts in _passes(items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
