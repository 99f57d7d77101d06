"""Identify languages by known words, backing off to letter groups for unseen ones.

A word that the model knows scores its frequency in each language. Any other word
scores the most telling known group of ``MAX_LETTERS`` letters inside it, or of one letter less and so on until
a group is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import stored

UNKNOWN = "und"
MAX_LETTERS = 4
_WORDS = re.compile(r"[^\W\d_]+")
#: Words whose scores a worker remembers, and documents counted at a time; both bound its memory.
_MEMO, _COUNTED_TOGETHER = 200_000, 1000


def _groups(word: str, n: int) -> list[str]:
    """The groups of ``n`` letters in a word; a leading digit tells them from words."""
    return [f"{n}{word[i : i + n]}" for i in range(len(word) - n + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, _COUNTED_TOGETHER) for b in batches for at in range(0, b.num_rows, _COUNTED_TOGETHER)):
        by_lang: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            by_lang.setdefault(lang, Counter()).update(_WORDS.findall((text.as_py() or "").lower()))
        for lang, words in by_lang.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["lang", "gram", "n"]
            )


def _with_groups(words: DataFrame) -> DataFrame:
    """Counts of words (``lang``, ``gram``, ``n``) and of the groups of letters in them, as ``_groups`` names these."""
    sizes = f"filter(sequence(1, {MAX_LETTERS}), k -> k <= length(gram))"
    groups = f"flatten(transform({sizes}, k -> transform(sequence(1, length(gram) - k + 1), i -> concat(k, substring(gram, i, k)))))"
    return words.unionByName(words.select("lang", F.explode(F.expr(groups)).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log frequencies of words and letter groups, one row per gram and one column per language."""

    def __init__(self, languages: list[str], grams: dict[str, int], scores: np.ndarray):
        self.languages, self.grams, self.scores = languages, grams, scores
        #: The less the other languages score beside the best one, the more a gram tells.
        self.others = scores.sum(axis=1).tolist()

    @classmethod
    def fit(cls, docs: DataFrame, per_language: int = 4000, grams_per_language: int = 40_000) -> LanguageModel:
        """Learn from documents with a ``lang``.

        At most about ``per_language`` whole documents of each language are read, chosen by a hash
        of doc_id, and the most frequent ``grams_per_language`` words and letter groups kept, so
        the model that reaches the driver has a fixed size per language.
        """
        known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
        sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
        if not sizes:
            return cls([], {}, np.zeros((1, 0)))
        shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        counts = known.where(draw < shares[F.col("lang")]).select("lang", "text").mapInArrow(_count, "lang string, gram string, n long")
        counts = _with_groups(stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-words"))
        top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        rows = counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= grams_per_language).drop("rank").toArrow().to_pydict()
        languages = sorted(sizes)
        column = {lang: i for i, lang in enumerate(languages)}
        grams = {gram: i + 1 for i, gram in enumerate(sorted(set(rows["gram"])))}
        table = np.zeros((len(grams) + 1, len(languages)))
        for lang, gram, n in zip(rows["lang"], rows["gram"], rows["n"], strict=True):
            table[grams[gram], column[lang]] = n
        totals = np.maximum(table.sum(axis=0), 1)
        scores = np.log((table + 0.5) / totals)
        scores[0] = 0
        return cls(languages, grams, (scores - scores.max(axis=1, keepdims=True)).astype(np.float32))

    def _row(self, word: str) -> int:
        row = self.grams.get(word)
        if row is not None:
            return row
        for size in range(MAX_LETTERS, 0, -1):
            known = [self.grams[g] for g in _groups(word, size) if g in self.grams]
            if known:
                return min(known, key=self.others.__getitem__)
        return 0

    def judge(self, texts: pa.Array | pa.ChunkedArray, memo: dict[str, int]) -> tuple[list[str], list[float]]:
        """Language and probability of each text; ``memo`` keeps the rows of words between calls."""
        langs, scores = [], []
        for text in texts:
            words = _WORDS.findall((text.as_py() or "").lower())
            # The pattern also takes signs such as fractions, which are no letters.
            if not self.languages or not any(c.isalpha() for word in words for c in word):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            if len(memo) > _MEMO:
                memo.clear()
            for word in set(words).difference(memo):
                memo[word] = self._row(word)
            rows = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
            total = self.scores[rows].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            langs.append(self.languages[best])
            scores.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
        return langs, scores

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``doc_id``, ``lang_pred`` and ``score`` for batches of ``doc_id`` and ``text``."""
        memo: dict[str, int] = {}
        for batch in batches:
            langs, scores = self.judge(batch["text"], memo)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, training: Column | None = None, **sizes: int) -> DataFrame:
    """Predict the language of each document from its whole text.

    ``training`` tells which rows may be learned from (default: all with a ``lang``);
    ``sizes`` goes to ``LanguageModel.fit``. Returns one row per row of ``docs``: ``doc_id``,
    ``lang_pred`` (a learned ``lang`` value) and ``score``, its probability. A text that is
    null or has no letter gets ``und`` and 0, as do all texts when nothing
    can be learned. An empty table gives no rows; other columns are ignored.
    """
    model = LanguageModel.fit(docs if training is None else docs.where(training), **sizes)
    return docs.select("doc_id", "text").mapInArrow(model.predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, min_score: float = 0.5, **sizes: int) -> DataFrame:
    """The documents whose language can be told, each with all its columns and a ``lang``.

    A document without a ``lang`` gets the predicted one. Null texts and those without a letter go, and so do
    texts whose best language has a probability under ``min_score``. When nothing can be learned, all texts
    with a letter stay as they are. Repeated rows are judged alike, and an empty table gives no rows.
    """
    model = LanguageModel.fit(docs, **sizes)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, int] = {}
        for batch in (b.slice(at, _COUNTED_TOGETHER) for b in batches for at in range(0, b.num_rows, _COUNTED_TOGETHER)):
            langs, scores = model.judge(batch.column(text), memo)
            named = pc.coalesce(batch.column(lang), pa.array(langs, pa.string()))
            kept = pa.array([found != UNKNOWN and score >= min_score for found, score in zip(langs, scores, strict=True)])
            yield batch.set_column(lang, batch.schema.field(lang), named).filter(kept)

    return docs.mapInArrow(judged, docs.schema)
