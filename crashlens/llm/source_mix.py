"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are counted, its share of the mix follows from the
weights, and the ratio of the two is how often each of its documents is taken:
``floor(rate)`` times, and once more with the probability of the fraction. The
draw is a hash of the seed and the doc_id, so reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import packed

#: A document is taken this often at most, and so a source gives at most this many times its size.
MAX_REPEATS = 3


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source with ``source`` and ``source_size``. Sources
    ordered by code point, null last, get the weights in turn and share the sum of all
    sizes by them. A target stops at ``max_repeats`` times its source's size, and the
    excess is shared by weight among the others until none is above. Sources
    that reach their limit are those with the smallest limit per weight, so one pass over the sources
    in that order finds the final shares. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size").cast("double") * max_repeats)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    free = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))
    level = F.min_by(free, F.when(free.isNotNull(), F.col("most") / F.col("weight"))).over(everything)
    return rows.withColumn("target", F.least(F.col("most"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).select("source", "source_size", "target")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size`` and
    ``target`` of its source, and ``copies``. A null text has no words; documents without
    a source form a source of their own. Rows that repeat are taken alike. An
    empty table gives no rows; other columns are ignored.
    """
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.least(F.floor(rate) + (draw < rate - F.floor(rate)).cast("long"), F.lit(max_repeats))
    named = targets.withColumnRenamed("source", "of")
    return sized.join(named, sized["source"].eqNullSafe(named["of"])).select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: each document with all its columns, once per copy taken.

    A doc_id that ``docs`` repeats is taken as often for each of its rows.
    """
    plan = mix_plan(docs, weights, seed, max_repeats).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    return packed(docs).join(plan, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
