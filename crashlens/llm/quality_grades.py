"""Grade documents by ordinal regression on rated examples.

The cumulative-link model gives a document one score, the sum of weights of its hashed
words, and compares it with ordered thresholds: P(grade >= k) = logistic(score -
threshold k). All grades share the weights, so a sparse grade learns from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import Words, mix, word_blocks

FEATURES = 1 << 18
_LAST = np.uint64(0xFFFFFF)
_MARKS = np.array([33 <= b < 128 and not chr(b).isalnum() and chr(b) not in ".,;:?" for b in range(256)])


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text of a block, and the text of each.

    Beside the words these are their last three bytes, which show stray marks, and,
    in eighths, the shares of words that repeat the one before and that end in a mark.
    """
    n_texts = len(words.first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(words.first))
    tails = np.zeros(len(text), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.ends - back, words.starts)
        tails = (tails << np.uint64(8)) | words.data[at].astype(np.uint64)
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    shapes = []
    for kind, flags in enumerate((again, _MARKS[words.data[words.ends - 1]])):
        eighths = np.ceil(8 * np.bincount(text, flags, n_texts) / np.maximum(np.diff(words.first), 1))
        shapes.append(mix(eighths.astype(np.uint64) + np.uint64(100 * kind + 1)))
    hashes = np.concatenate([words.hashes, mix((tails & _LAST) + np.uint64(1 << 40)), *shapes])
    place = np.concatenate([text, text, *[np.arange(n_texts)] * len(shapes)]).astype(np.int64) * FEATURES + (hashes & np.uint64(FEATURES - 1)).astype(np.int64)
    place = np.unique(place)
    return place % FEATURES, place // FEATURES


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch["text"], lower=True):
            features, text = _features(words)
            ends = np.searchsorted(text, np.arange(len(words.first)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["grade"][words.rows], lists], names=["grade", "features"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _association(column: np.ndarray, row: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Largest chi-square of each feature with being at or above a grade."""
    uses, best = np.bincount(column, minlength=FEATURES), np.zeros(FEATURES)
    for reached in above.T:
        share = reached.mean()
        surplus = np.bincount(column, reached[row].astype(float), FEATURES) - uses * share
        best = np.maximum(best, surplus**2 / np.maximum(uses * share * (1 - share), 1e-9))
    return best


class GradeModel:
    """Weights of the hashed features and increasing thresholds between the grades 0, 1, 2, ..."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights.astype(np.float32), thresholds

    @classmethod
    def fit(cls, rated: DataFrame, max_examples: int = 10_000, rounds: int = 300, min_association: float = 15, penalty: float = 1e-3) -> GradeModel | None:
        """Learn from ``text`` and integer ``grade``; None if there are not two grades to tell apart.

        At most ``max_examples`` whole documents are used, chosen by a hash of ``doc_id``.
        Features whose chi-square with the grades stays under ``min_association`` get no
        weight: most words are too rare to tell anything.
        """
        rated = rated.where("grade IS NOT NULL AND text IS NOT NULL")
        share = max_examples / max(rated.count(), max_examples)
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        table = rated.where(draw < share).select("grade", "text").mapInArrow(_example_features, "grade int, features array<int>").toArrow().combine_chunks()
        grade = table["grade"].to_numpy()
        if len(np.unique(grade)) < 2:
            return None
        lists = table["features"].combine_chunks()
        column, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(grade)), sizes)
        above = grade[:, None] >= np.arange(1, grade.max() + 1)
        telling = _association(column, row, above) >= min_association
        row, column = row[telling[column]], column[telling[column]]
        cuts = np.linspace(-1.0, 1.0, above.shape[1])
        weights, seen_w, seen_c = np.zeros(FEATURES), np.full(FEATURES, 1e-8), np.full(len(cuts), 1e-8)
        for _ in range(rounds):
            score = np.bincount(row, weights[column], len(grade))
            error = (_logistic(score[:, None] - cuts) - above) / len(grade)
            slope = np.bincount(column, error.sum(axis=1)[row], FEATURES) + penalty * weights / len(grade) ** 0.5
            seen_w += slope**2
            seen_c += error.sum(axis=0) ** 2
            weights -= 0.1 * slope / np.sqrt(seen_w)
            cuts = np.sort(cuts + 0.1 * error.sum(axis=0) / np.sqrt(seen_c))
        return cls(weights, cuts)

    def grade(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``doc_id``, expected grade and probability of the top grade of each text."""
        for batch in batches:
            for words in word_blocks(batch["text"], lower=True):
                features, text = _features(words)
                score = np.bincount(text, self.weights[features], len(words.first) - 1)
                tails = _logistic(score[:, None] - self.thresholds)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][words.rows], pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], names=["doc_id", "expected_grade", "top_probability"]
                )


def rated_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with a ``grade``: 0 toxic, 1 of low quality, 2 good.

    Labels without quality or toxicity, and those without a document, are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic").isNotNull(), 1 + F.col("quality")).cast("int")
    labels = labels.groupBy("doc_id").agg(F.min(grade).alias("grade"))
    return docs.select("doc_id", "text").join(labels, "doc_id")


def grade_documents(docs: DataFrame, rated: DataFrame, min_top_probability: float = 0.5, **settings: float) -> DataFrame:
    """Grade every document by its whole text, learning from ``rated`` (``doc_id``, ``text``, ``grade``).

    Returns one row per row of ``docs``: ``doc_id``, ``expected_grade``, ``top_probability`` (that
    it has the highest grade) and ``kept`` (that probability reaches ``min_top_probability``). A null text counts
    as empty and gets the grade of a document without known words. Without two different grades to learn
    from, grade and probability are null and all is kept. An empty table gives no rows; other columns are ignored.
    """
    model = GradeModel.fit(rated, **settings)
    if model is None:
        nothing = F.lit(None).cast("double")
        return docs.select("doc_id", nothing.alias("expected_grade"), nothing.alias("top_probability"), F.lit(True).alias("kept"))
    graded = docs.select("doc_id", "text").mapInArrow(model.grade, "doc_id long, expected_grade double, top_probability double")
    return graded.withColumn("kept", F.col("top_probability") >= min_top_probability)
