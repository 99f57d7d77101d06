"""Joins, lookups, aggregations, sorts and set operations over staged tables.

Crash-to-person joins meet a heavy skew: one crash may hold a large share of
all person rows. Every report that only needs counts therefore aggregates the
person side per crash key first (map-side partial aggregation folds the hot
key into a handful of rows per task), joins those counts to the crash side
aggregated the same way, and multiplies. The join then moves one row per key
and label instead of one row per person, and no task receives the hot key's
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.numeric import percentage
from crashlens.operators.filters import is_driver, known_cause, real_number
from crashlens.operators.skew import skew_safe_join

KEY = "crash_record_id"
CAUSE = "prim_contributory_cause"


# ---------------------------------------------------------------- joins

def pair_crash_people(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Every person with the crash they belong to (inner join on a non-NULL key).

    Repeated rows on either side multiply. Both sides are projected first, so
    the two crash_date columns stay apart: crash_date is the crash's,
    person_crash_date the person's. A crash key holding many person rows is
    split across tasks (see ``skew_safe_join``).
    """
    c = crashes.where(F.col(KEY).isNotNull()).select(
        KEY, "crash_date", CAUSE, "weather_condition")
    p = people.where(F.col(KEY).isNotNull()).select(
        KEY, "person_id", F.col("crash_date").alias("person_crash_date"),
        "person_type", "sex", "age_group")
    return skew_safe_join(p, c, KEY, "inner").select(
        KEY, "person_id", "crash_date", CAUSE, "weather_condition",
        "person_crash_date", "person_type", "sex", "age_group")


def driver_pair_counts(crashes: DataFrame, people: DataFrame, person_columns: list[str],
                       person_filter: Column | None = None) -> DataFrame:
    """Per crash key, cause and person columns: the number of (driver, crash) pairs.

    Each side is aggregated per key before the join, and the pair count of a
    key is the product of the two side counts. Rows are not yet summed over
    keys; ``weighted_driver_pairs`` does that. Returns cause, person_columns
    and pairs.
    """
    d = people.where(is_driver(F.col("person_type")) & F.col(KEY).isNotNull())
    if person_filter is not None:
        d = d.where(person_filter)
    d = d.groupBy(KEY, *person_columns).agg(F.count(F.lit(1)).alias("n_people"))
    c = (
        crashes.where(known_cause(F.col(CAUSE)) & F.col(KEY).isNotNull())
        .groupBy(KEY, CAUSE).agg(F.count(F.lit(1)).alias("n_crashes"))
    )
    return c.join(d, KEY, "inner").select(
        CAUSE, *person_columns, (F.col("n_people") * F.col("n_crashes")).alias("pairs"))


def weighted_driver_pairs(crashes: DataFrame, people: DataFrame, person_columns: list[str],
                          person_filter: Column | None = None) -> DataFrame:
    """Counts of (driver, crash) pairs per known cause and person columns.

    Equivalent to joining known-cause crash rows with driver rows on the crash
    key and counting pairs by (cause, *person_columns).
    """
    return (driver_pair_counts(crashes, people, person_columns, person_filter)
            .groupBy(CAUSE, *person_columns).agg(F.sum("pairs").alias("pairs")))


def driver_label_shares(crashes: DataFrame, people: DataFrame, label_column: str, labels: list[str],
                        names: list[str], person_filter: Column | None = None) -> DataFrame:
    """Per known cause, the share of (driver, crash) pairs whose driver has each listed label.

    Drivers are counted per crash key with one column per label plus the
    total (map-side partial aggregation folds a hot key into a row per task),
    so their shuffle on the crash key is also the partitioning the join needs:
    the larger side moves once. Crash rows are counted per (key, cause).
    Shares are sums of label count times crash count over sums of total
    count times crash count; unlisted and NULL labels stay in the total.
    """
    d = people.where(is_driver(F.col("person_type")) & F.col(KEY).isNotNull())
    if person_filter is not None:
        d = d.where(person_filter)
    per_key = d.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(label_column) == F.lit(v)).alias(f"_n{i}") for i, v in enumerate(labels)])
    c = (
        crashes.where(known_cause(F.col(CAUSE)) & F.col(KEY).isNotNull())
        .groupBy(KEY, CAUSE).agg(F.count(F.lit(1)).alias("_crashes"))
    )
    joined = c.join(per_key, KEY, "inner")
    total = F.sum(F.col("_total") * F.col("_crashes"))
    return joined.groupBy(CAUSE).agg(*[
        percentage(F.sum(F.col(f"_n{i}") * F.col("_crashes")), total).alias(n) for i, n in enumerate(names)])


def drivers_per_crash(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Each crash row with the number of driver rows of its crash (0 when none).

    The driver count per key is computed first, so the hot key arrives at the
    join as a single row; crash rows are the side whose hot keys are split, by
    a hash of the whole row.
    """
    rows = crashes.select(KEY, F.xxhash64(*crashes.columns).alias("_row"))
    counts = (
        people.where(is_driver(F.col("person_type")) & F.col(KEY).isNotNull())
        .groupBy(KEY).agg(F.count(F.lit(1)).alias("drivers"))
    )
    return (
        skew_safe_join(rows, counts, KEY, "left")
        .select(KEY, F.coalesce(F.col("drivers"), F.lit(0)).cast("bigint").alias("drivers"))
    )


def injury_total_by_cause(crashes: DataFrame) -> DataFrame:
    """Per cause, total injuries over rows whose incapacitating count is a real number.

    NULL totals are skipped and NaN makes the sum NaN. The NULL cause gets
    NULL: a key lookup with = never matches NULL.
    """
    keep = real_number(F.col("injuries_incapacitating"))
    return crashes.groupBy(CAUSE).agg(
        F.when(F.col(CAUSE).isNotNull(), F.sum(F.when(keep, F.col("injuries_total"))))
        .alias("total_injuries"))


# ---------------------------------------------------------------- aggregations

def count_rows(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_non_null(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Count the key's own non-NULL values per group, so the NULL group reports 0."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias(name))


def sum_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum per group: NULL skipped, NaN propagates, NULL when all are NULL."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def share_pivot(df: DataFrame, key: str, label_column: str, labels: list[str],
                names: list[str], mask_null_key: bool = False) -> DataFrame:
    """Per key, rows with each listed label as a percentage of all the key's rows.

    One pass and one shuffle, however many labels. With ``mask_null_key`` the
    NULL key's row keeps NULL ratios, as a key lookup with = would give.
    """
    aggs = []
    for v, n in zip(labels, names):
        ratio = percentage(F.count_if(F.col(label_column) == F.lit(v)), F.count(F.lit(1)))
        if mask_null_key:
            ratio = F.when(F.col(key).isNotNull(), ratio)
        aggs.append(ratio.alias(n))
    return df.groupBy(key).agg(*aggs)


# ---------------------------------------------------------------- ordering

def nan_rank(x: Column) -> Column:
    """0 for numbers, 1 for NaN, 2 for NULL: Spark sorts NaN above every number."""
    return F.when(x.isNull(), 2).when(F.isnan(x), 1).otherwise(0)


def order_desc_numbers_first(df: DataFrame, value: str, tie: str) -> DataFrame:
    """Numbers descending, then NaN, then NULL; ties by ``tie`` ascending, NULL first."""
    return df.orderBy(nan_rank(F.col(value)), F.col(value).desc(), F.col(tie).asc_nulls_first())


def order_ascending(df: DataFrame, *columns: str) -> DataFrame:
    """Ascending with NULL first on every column."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])


# ---------------------------------------------------------------- set operations

def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
