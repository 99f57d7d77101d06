"""Which circumstances meet in crashes more often than by chance."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.numeric import percentage
from crashlens.operators.filters import real_number
from crashlens.settings import cut_lineage

CIRCUMSTANCES = ["prim_contributory_cause", "weather_condition", "lighting_condition", "roadway_surface_cond"]


def crash_circumstances(crashes: DataFrame, columns: list[str] = CIRCUMSTANCES, min_percent: int = 1) -> DataFrame:
    """Combinations of values of two or more columns that at least ``min_percent`` of all staged crash rows have.

    A combination can only be frequent if each of its values is. So values are counted first, rarer ones are
    blanked out, and the rows fold into the few combinations that remain before any larger
    set is counted. Returns the values (NULL in columns left open), ``crashes``, ``lift`` (how many times as often as
    by chance) and ``severe_ratio`` (percentage with fatal or incapacitating injuries).
    """
    severe = F.greatest(*[real_number(F.col(c)) & (F.col(c) > 0) for c in ("injuries_fatal", "injuries_incapacitating")])
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])
    singles = crashes.select(F.explode(F.concat(pairs, F.array(F.struct(F.lit("").alias("name"), F.lit("").alias("value"))))).alias("x")).groupBy("x.name", "x.value").agg(F.count("*").alias("n"))
    singles = cut_lineage(singles.where("value IS NOT NULL"))
    total = singles.where("name = ''").select("n").scalar()  # every row has the empty pair once
    frequent = singles.where("name <> ''").where(F.col("n") * 100 >= total * min_percent)

    rows = crashes.select(*columns, severe.alias("severe"))
    for c in columns:  # at most 100 / min_percent values each
        kept = frequent.where(F.col("name") == c).select(F.col("value").alias(c), F.col("value").alias("kept"))
        rows = rows.join(F.broadcast(kept), c, "left").withColumn(c, F.col("kept")).drop("kept")
    folded = cut_lineage(rows.groupBy(*columns).agg(F.count("*").alias("n"), F.count_if("severe").alias("n_severe")))

    sets = [s for size in range(2, len(columns) + 1) for s in combinations(columns, size)]
    choices = F.array(*[F.struct(*[(F.col(c) if c in s else F.lit(None).cast("string")).alias(c) for c in columns], F.lit(len(s)).alias("size")) for s in sets])
    counted = folded.select("n", "n_severe", F.inline(choices)).where(sum(F.col(c).isNotNull().cast("int") for c in columns) == F.col("size"))
    found = counted.groupBy(*columns).agg(F.sum("n").alias("crashes"), F.sum("n_severe").alias("n_severe")).where(F.col("crashes") * 100 >= total * min_percent)

    chance = F.lit(1.0)
    for c in columns:
        share = frequent.where(F.col("name") == c).select(F.col("value").alias(c), (F.col("n") / total).alias(f"share_{c}"))
        found = found.join(F.broadcast(share), c, "left")
        chance = chance * F.coalesce(f"share_{c}", F.lit(1.0))
    return found.select(*columns, "crashes", (F.col("crashes") / total / chance).alias("lift"), percentage(F.col("n_severe"), F.col("crashes")).alias("severe_ratio"))
