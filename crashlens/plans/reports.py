"""The six injury, driver and weather reports over the staged tables.

Each report is one grouped aggregation: the per-label shares that a
per-group correlated count would express are computed as conditional counts
inside a single ``groupBy``, so every input is scanned once and shuffled once
(on the few report keys, after map-side partial aggregation).

Ratios are doubles on a 0-100 scale. Output column names are part of the
published reports, misspellings included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import AGE_GROUP_LABELS, DAY_TIME_LABELS
from crashlens.functions.numeric import percentage, round_half_away
from crashlens.operators.filters import drivers, recorded_sex, with_real_incapacitating
from crashlens.operators.relational import (
    CAUSE, driver_label_shares, order_ascending, order_desc_numbers_first, share_pivot,
)
from crashlens.sinks.tables import follow_writes

AGE_RATIO_COLUMNS = ["child_ratio", "teen_ratio", "young_adults_ratio", "old_adults_ratio", "eldery_ratio"]
DAY_TIME_RATIO_COLUMNS = [
    "midnight_ratio", "early_morning_ratio", "morning_ratio",
    "afternoon_ratio", "evening_ratio", "night_ratio",
]


def severity_by_cause(crashes: DataFrame) -> DataFrame:
    """Incapacitating injuries as a percentage of all injuries, per primary cause.

    Only rows whose incapacitating count is a real number count, for both
    sums; fatal injuries are not in the numerator. Rounded to 2 decimals,
    halves away from zero. NULL for the NULL cause and for a zero or NULL
    total; NaN when a kept total is NaN. Highest first, then NaN, then NULL.
    """
    grouped = with_real_incapacitating(crashes).groupBy(CAUSE).agg(
        F.sum("injuries_incapacitating").alias("num"), F.sum("injuries_total").alias("den"))
    ratio = F.when(F.col(CAUSE).isNotNull(), round_half_away(percentage(F.col("num"), F.col("den"))))
    return order_desc_numbers_first(
        grouped.select(CAUSE, ratio.alias("severity_ratio")), "severity_ratio", CAUSE)


def severity_by_cause_for_year(staged_by_year: DataFrame, year: int) -> DataFrame:
    """Severity per cause for one crash year of a year-partitioned staged table.

    The predicate on the partition column prunes every other year's files.
    """
    one_year = staged_by_year.where(F.col("crash_year") == F.lit(year))
    return severity_by_cause(one_year.where(F.col("crash_date").isNotNull()))


def cause_by_driver_age(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Age-group mix of drivers per known primary cause, counting (driver, crash) pairs.

    Drivers without an age group stay in the denominator, so a row may total
    less than 100. Unordered.
    """
    return driver_label_shares(crashes, people, "age_group", AGE_GROUP_LABELS, AGE_RATIO_COLUMNS)


def cause_by_driver_sex(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Female and male shares of drivers per known cause, highest female share first.

    Drivers with NULL or 'X' sex leave both sides; other values stay in the
    denominator only.
    """
    shares = driver_label_shares(crashes, people, "sex", ["F", "M"], ["females_ratio", "males_ratio"],
                                 person_filter=recorded_sex(F.col("sex")))
    return shares.orderBy(F.col("females_ratio").desc_nulls_last(), F.col(CAUSE).asc_nulls_first())


def drivers_by_sex(people: DataFrame) -> DataFrame:
    """Each recorded sex as a share of all drivers, smallest first.

    The NULL sex row reports 0 (it counts its own non-NULL values), while its
    drivers stay in the denominator. The total is a scalar subquery over the
    grouped rows, whose shuffle Spark reuses.
    """
    grouped = drivers(people).groupBy("sex").agg(
        F.count("sex").alias("n"), F.count(F.lit(1)).alias("rows"))
    total = grouped.agg(F.sum("rows")).scalar()
    out = grouped.select("sex", percentage(F.col("n"), total).alias("percentage"))
    return out.orderBy(F.col("percentage").asc_nulls_first(), F.col("sex").asc_nulls_first())


def daytime_share_by_month(crashes: DataFrame) -> DataFrame:
    """Time-of-day mix per stored crash month, all years pooled, by month (NULL first).

    Rows with no time-of-day label stay in the denominator; the NULL month
    keeps NULL ratios.
    """
    shares = share_pivot(crashes, "crash_month", "day_time", DAY_TIME_LABELS,
                         DAY_TIME_RATIO_COLUMNS, mask_null_key=True)
    return order_ascending(shares, "crash_month")


def weather_influence(crashes: DataFrame) -> DataFrame:
    """Per weather condition, the percentage of its crashes caused by weather.

    Conditions without a weather-caused crash are absent, not 0; the NULL
    condition gets NULL. Highest first, NULL last.
    """
    grouped = crashes.groupBy("weather_condition").agg(
        F.count_if(F.col(CAUSE) == "WEATHER").alias("hits"), F.count(F.lit(1)).alias("rows"))
    ratio = F.when(F.col("weather_condition").isNotNull(), percentage(F.col("hits"), F.col("rows")))
    out = grouped.where(F.col("hits") > 0).select("weather_condition", ratio.alias("crashe_likehood"))
    return out.orderBy(F.col("crashe_likehood").desc_nulls_last(), F.col("weather_condition").asc_nulls_first())


def weather_influence_by_day(crashes: DataFrame) -> DataFrame:
    """Per weather condition, the percentage of its crash days that had a weather-caused crash.

    A crash day of a condition is a calendar day with at least one crash in
    that condition; undated crashes are left out. Conditions without any
    weather-caused crash are absent, as in ``weather_influence``. Days are
    first reduced to one row per (condition, day) with map-side partial
    aggregation, so a busy day costs one row per task.
    """
    days = (crashes.where(F.col("crash_date").isNotNull())
            .groupBy("weather_condition", F.to_date("crash_date").alias("crash_day"))
            .agg(F.max((F.col(CAUSE) == "WEATHER").cast("int")).alias("weather_caused")))
    grouped = days.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("days"), F.sum(F.coalesce(F.col("weather_caused"), F.lit(0))).alias("hit_days"))
    ratio = F.when(F.col("weather_condition").isNotNull(), percentage(F.col("hit_days"), F.col("days")))
    out = grouped.where(F.col("hit_days") > 0).select("weather_condition", ratio.alias("weather_day_share"))
    return out.orderBy(F.col("weather_day_share").desc_nulls_last(), F.col("weather_condition").asc_nulls_first())


REPORTS = {
    "severity_by_cause": lambda c, p: severity_by_cause(c),
    "cause_by_driver_age": cause_by_driver_age,
    "cause_by_driver_sex": cause_by_driver_sex,
    "drivers_by_sex": lambda c, p: drivers_by_sex(p),
    "daytime_share_by_month": lambda c, p: daytime_share_by_month(c),
    "weather_influence": lambda c, p: weather_influence(c),
}


def all_reports(crashes: DataFrame, people: DataFrame) -> dict[str, DataFrame]:
    return {name: build(crashes, people) for name, build in REPORTS.items()}


def publish_report_views(spark: SparkSession, crashes: DataFrame, people: DataFrame,
                         prefix: str = "") -> list[str]:
    """Publish the six reports as temporary views, recomputed from the staged tables on each read.

    The views follow every write of ``crashlens.sinks``. After another program has written to the
    tables, call ``refresh_views`` with the returned names.
    """
    names = []
    for name, report in all_reports(crashes, people).items():
        view = f"{prefix}{name}"
        report.createOrReplaceTempView(view)
        names.append(view)
    follow_writes(spark, names)
    return names


def refresh_views(spark: SparkSession, views: list[str]) -> None:
    """List the files under published views anew, after an append to their tables or a rebuild."""
    for view in views:
        spark.catalog.refreshTable(view)
