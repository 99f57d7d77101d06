"""Crashes that follow one another on a street.

A street may hold a large share of all crashes, so no step gathers one: rows are grouped by street and
period, and what crosses from one period to the next is carried by a small table of periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.casts import to_double, to_timestamp_ntz
from crashlens.operators.filters import real_number

STREET = "street_name"
MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def wall_micros(time: Column) -> Column:
    """Microseconds of a timestamp without zone since 1970, by its own clock."""
    fraction = F.date_part(F.lit("SECOND"), time) % 1
    return F.unix_timestamp(time) * 1_000_000 + (fraction * 1_000_000).cast("long")


def street_crashes(raw: DataFrame) -> DataFrame:
    """One row per crash and street: its newest ``crash_time``, the same in microseconds (``at``), and whether it was ``severe``.

    A crash is severe if a row of it counts fatal or incapacitating injuries. Rows without a key, a street or
    a date that parses are left out.
    """
    harm = [to_double(F.col(c)) for c in ("injuries_fatal", "injuries_incapacitating")]
    severe = F.greatest(*[real_number(h) & (h > 0) for h in harm])
    dated = raw.select("crash_record_id", STREET, to_timestamp_ntz(F.col("crash_date")).alias("crash_time"), severe.alias("severe"))
    dated = dated.where(f"crash_record_id IS NOT NULL AND {STREET} IS NOT NULL AND crash_time IS NOT NULL")
    crashes = dated.groupBy(STREET, "crash_record_id").agg(F.max("crash_time").alias("crash_time"), F.max("severe").alias("severe"))
    return crashes.withColumn("at", wall_micros(F.col("crash_time")))


def secondary_crashes(raw: DataFrame, gap_minutes: int = 30, period_days: int = 28) -> DataFrame:
    """Episodes of at least two crashes on a street, each at most ``gap_minutes`` after the one before.

    Returns ``street_name``, ``started``, ``ended``, and the number of ``crashes`` and ``severe_crashes``.
    """
    gap = gap_minutes * MINUTE
    crashes = street_crashes(raw).withColumn("period", F.floor(F.col("at") / (period_days * DAY)))
    in_period = Window.partitionBy(STREET, "period").orderBy("at")
    # The start of a crash's episode, as far as it lies in the same period.
    starts = F.when(F.col("at") - F.lag("at").over(in_period) > gap, F.col("at"))
    crashes = crashes.withColumn("started_at", F.last(starts, ignorenulls=True).over(in_period.rowsBetween(Window.unboundedPreceding, 0)))

    periods = crashes.groupBy(STREET, "period").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("started_at").alias("last_start"))
    in_order = Window.partitionBy(STREET).orderBy("period")
    continues = F.coalesce(F.col("first") - F.lag("last").over(in_order) <= gap, F.lit(False))
    periods = periods.withColumn("own_start", F.when(~continues, F.col("first")))
    # The first episode of a period began in it, or where the last start of the periods before lies.
    latest = F.last(F.coalesce("last_start", "own_start"), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    periods = periods.select(STREET, "period", F.coalesce("own_start", latest).alias("carried_start"))

    episodes = crashes.join(periods, [STREET, "period"]).groupBy(STREET, F.coalesce("started_at", "carried_start").alias("start")).agg(
        F.min("crash_time").alias("started"), F.max("crash_time").alias("ended"), F.count("*").alias("crashes"), F.count_if("severe").alias("severe_crashes"))
    return episodes.where("crashes > 1").drop("start")


def street_risk_history(raw: DataFrame, days: int = 28) -> DataFrame:
    """Each crash with the crashes on its street in the ``days`` before it, and how many of those were severe.

    A crash exactly ``days`` times 24 hours earlier counts, one at the same time does not. Each crash also
    stands in the following period of that length, so that every period has all that its crashes look back on.
    """
    crashes = street_crashes(raw)
    own = F.floor(F.col("at") / (days * DAY))
    placed = crashes.select("*", own.alias("own"), F.explode(F.array(own, own + 1)).alias("period"))
    back = Window.partitionBy(STREET, "period").orderBy("at").rangeBetween(-days * DAY, -1)
    counted = placed.select("*", F.count("*").over(back).alias("crashes_before"), F.count_if("severe").over(back).alias("severe_before"))
    return counted.where("own = period").select("crash_record_id", STREET, "crash_time", "crashes_before", "severe_before")
