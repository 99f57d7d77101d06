"""Where crashes cluster: counts per cell of a grid of hundredths of a degree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.casts import to_double

PLAIN_DECIMAL = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"


def grid_cell(degrees: Column) -> Column:
    """The greatest integer not above 100 times the value of plain decimal text; NULL for other text.

    It is read from the digits, so a value on a cell's edge is never rounded into another cell.
    """
    sign, whole, fraction = (F.regexp_extract(degrees, PLAIN_DECIMAL, i) for i in (1, 2, 3))
    hundredths = F.concat(whole, F.rpad(F.substring(fraction, 1, 2), 2, "0")).try_cast("bigint")
    beyond = F.substring(fraction, 3, 2**31 - 1).rlike("[1-9]").cast("int")
    return F.when(degrees.rlike(PLAIN_DECIMAL), F.when(sign == "-", -hundredths - beyond).otherwise(hundredths))


def crash_hotspots(crashes: DataFrame) -> DataFrame:
    """Distinct crashes and severe crashes per cell, and crashes in the cell and its eight neighbours.

    Takes raw crash rows; those without a key or a position are left out. Busiest surroundings come first.
    """
    harm = [to_double(F.col(c)) for c in ("injuries_fatal", "injuries_incapacitating")]
    severe = F.greatest(*[F.coalesce((h > 0) & ~F.isnan(h), F.lit(False)) for h in harm])
    placed = crashes.where("crash_record_id IS NOT NULL").select(
        "crash_record_id", grid_cell(F.col("latitude")).alias("lat_cell"), grid_cell(F.col("longitude")).alias("lon_cell"), severe.alias("severe"))
    placed = placed.where("lat_cell IS NOT NULL AND lon_cell IS NOT NULL")
    once = placed.groupBy("lat_cell", "lon_cell", "crash_record_id").agg(F.max("severe").alias("severe"))
    cells = once.groupBy("lat_cell", "lon_cell").agg(F.count("*").alias("n"), F.count_if("severe").alias("n_severe"))

    # Each cell adds its crashes to the nine cells around it, so that no join is needed.
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    spread = cells.withColumn("up", F.explode(steps)).withColumn("right", F.explode(steps))
    own = (F.col("up") == 0) & (F.col("right") == 0)
    counted = spread.groupBy((F.col("lat_cell") + F.col("up")).alias("lat_cell"), (F.col("lon_cell") + F.col("right")).alias("lon_cell")).agg(
        F.sum(F.when(own, F.col("n"))).alias("crashes"), F.sum(F.when(own, F.col("n_severe"))).alias("severe_crashes"), F.sum("n").alias("nearby_crashes"))
    return counted.where("crashes IS NOT NULL").orderBy(F.desc("nearby_crashes"), "lat_cell", "lon_cell")
