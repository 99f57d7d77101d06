"""Joins that stay balanced when one key holds a large share of a table.

A hash join sends every row of a key to one task. When one crash key holds a
third of all person rows, that task would hold a third of the data. Here the
keys of the large side with more rows than a fair share (its rows divided by
the number of shuffle partitions, and at least ``MIN_HOT_ROWS``) are found
first. Fewer keys than partitions can exceed a fair share, so that list is
small by construction and is broadcast. When the whole side has no more than
``MIN_HOT_ROWS`` keyed rows, no key can be hot and the join is a plain one. Rows of a hot key are spread over several salts by a hash of the
row (deterministic, so a recomputed task assigns the same salts), and the
other side's rows of that key are repeated once per salt. Every other key has
the single salt 0.

Rows with a NULL key never match; they bypass the join and are added back
where the join type keeps them, so they do not all land in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.settings import cut_lineage

SALT = "_salt"
SALTS = "_salts"
# Rows of one key that a single task handles comfortably; only keys above
# both this and a fair share are split.
MIN_HOT_ROWS = 1_000_000


def hot_keys(keyed: DataFrame, key: str, partitions: int, share: int) -> DataFrame:
    """Keys with more than ``share`` rows, with the number of salts each gets.

    With ``share`` at least rows/partitions, fewer than ``partitions`` keys
    qualify. The result is written down: both join sides read it.
    """
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = counts.where(F.col("n") > F.lit(share)).select(
        key, F.least(F.lit(partitions), F.ceil(F.col("n") / F.lit(share))).cast("int").alias(SALTS))
    return F.broadcast(cut_lineage(hot))


def _salted(big: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    n = F.col(SALTS)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), n.cast("long")).cast("int")
    return (big.join(hot, key, "left")
            .withColumn(SALT, F.when(n.isNotNull(), spread).otherwise(F.lit(0))).drop(SALTS))


def _replicated(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    n = F.col(SALTS)
    copies = F.when(n.isNotNull(), F.sequence(F.lit(0), n - 1)).otherwise(F.array(F.lit(0)))
    return small.join(hot, key, "left").withColumn(SALT, F.explode(copies)).drop(SALTS)


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   partitions: int | None = None, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Join ``big`` (whose hot keys are split) with ``small`` (repeated for hot keys) on ``key``.

    ``how`` is one of inner, left (big on the left), left_anti and left_semi
    (keeping rows of big). The result equals ``big.join(small, key, how)``.
    Counting the keyed rows reads only the key column.
    """
    if partitions is None:
        partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = big.where(F.col(key).isNotNull())
    small_keyed = small.where(F.col(key).isNotNull())
    total = keyed.select(key).count()
    if total <= min_hot_rows:
        joined = keyed.join(small_keyed, key, how)
    else:
        hot = hot_keys(keyed, key, partitions, max(min_hot_rows, total // partitions))
        joined = _salted(keyed, key, hot).join(_replicated(small_keyed, key, hot), [key, SALT], how)
        joined = joined.drop(SALT)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(big.where(F.col(key).isNull()), allowMissingColumns=True)
