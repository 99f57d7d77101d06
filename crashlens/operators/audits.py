"""Audits of raw and staged tables: orphans, duplicates, casts, profiles, drift, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.casts import to_decimal, to_double, to_timestamp_ntz
from crashlens.operators.filters import real_number
from crashlens.operators.relational import CAUSE, KEY, weighted_driver_pairs
from crashlens.operators.skew import skew_safe_join
from crashlens.operators.staging import with_crash_year

# Typed columns of each raw table and the cast staging applies to them.
TYPED_COLUMNS = {
    "crashes_data": [
        ("crash_date", "timestamp"), ("posted_speed_limit", "decimal"), ("num_units", "decimal"),
        ("crash_hour", "decimal"), ("crash_day_of_week", "decimal"), ("crash_month", "decimal"),
        ("injuries_total", "double"), ("injuries_fatal", "double"),
        ("injuries_incapacitating", "double"), ("injuries_non_incapacitating", "double"),
    ],
    "people_data": [
        ("crash_date", "timestamp"), ("seat_no", "decimal"), ("age", "double"),
        ("bac_result_value", "double"),
    ],
}
_CAST = {"timestamp": to_timestamp_ntz, "decimal": to_decimal, "double": to_double}


def orphan_people(people_raw: DataFrame, crashes_raw: DataFrame) -> DataFrame:
    """People whose crash key is NULL or matches no crash row (exact text)."""
    crash_keys = crashes_raw.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    people = people_raw.select("person_id", KEY)
    return skew_safe_join(people, crash_keys, KEY, "left_anti").select("person_id", KEY)


def exact_duplicates(raw: DataFrame, key: str = KEY, date_column: str = "crash_date") -> DataFrame:
    """Rows repeated identically in every column (NULL equal to NULL), with their copy count."""
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select(key, date_column, "copies")


def unparseable_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """Per typed column, rows whose text is not NULL but whose staged value is NULL.

    One pass over the table; 'nan' counts for decimal columns only, since it
    is NaN in double columns.
    """
    specs = TYPED_COLUMNS[table_name]
    counts = raw.agg(*[
        F.count_if(F.col(c).isNotNull() & _CAST[kind](F.col(c)).isNull()).alias(c)
        for c, kind in specs
    ])
    return counts.unpivot([], [c for c, _ in specs], "column_name", "bad_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("bad_rows").cast("bigint"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: all rows, NULL rows and distinct non-NULL values (exact).

    Columns are unpivoted into (column, value) pairs and counted per pair with
    map-side partial aggregation, so frequent values shrink before the
    shuffle; the per-column totals come from those counts.
    """
    columns = raw.columns
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def field_drift(spark: SparkSession, records: DataFrame, declared: dict[str, list[str]]) -> DataFrame:
    """Every field name sent per dataset: first run date, records holding it, declared or not.

    ``records`` has dataset_key, run_date and the record map; ``declared``
    maps dataset_key to the raw table's column names.
    """
    fields = records.select("dataset_key", "run_date", F.explode(F.map_keys("record")).alias("field_name"))
    seen = fields.groupBy("dataset_key", "field_name").agg(
        F.min("run_date").alias("first_run_date"), F.count(F.lit(1)).alias("records"))
    known = spark.createDataFrame(
        [(k, c) for k, cols in declared.items() for c in cols], "dataset_key string, field_name string"
    ).withColumn("declared", F.lit(True))
    return seen.join(known, ["dataset_key", "field_name"], "left").select(
        "dataset_key", "field_name", "first_run_date", "records",
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"))


def rows_per_year(staged: DataFrame, key: str = KEY) -> DataFrame:
    """Per crash year (NULL as one): staged rows and distinct non-NULL keys."""
    return with_crash_year(staged).groupBy("crash_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("crashes"))


def busiest_keys(people_raw: DataFrame, k: int = 10, key: str = KEY) -> DataFrame:
    """The k crash keys with the most person rows, ties by key; rank 1..k.

    Counting per key aggregates map-side, and the top k is taken without a
    global sort (each task keeps its own k best).
    """
    counts = people_raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("people"))
    top = counts.orderBy(F.col("people").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("people").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "people")


def approx_distinct_by(df: DataFrame, group: str, key: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys per group (relative sd ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_crashes"))


def driver_age_quantiles(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Median and 90th-percentile driver age per known cause, computed exactly.

    Ages are first counted per (cause, age) through the pre-aggregated
    crash-driver join; the quantiles then come from running counts over the
    distinct ages of each cause, so no cause's individual ages are gathered in
    one place. The p-quantile is the smallest age with at least p of the ages
    at or below it, tested in integers (2 * running >= total for the median,
    10 * running >= 9 * total for p90).
    """
    age = F.col("age")
    pairs = weighted_driver_pairs(crashes, people, ["age"], person_filter=real_number(age) & (age >= 0))
    w = Window.partitionBy(CAUSE).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    running = pairs.select(CAUSE, "age", "pairs",
                           F.sum("pairs").over(w).alias("running"),
                           F.sum("pairs").over(Window.partitionBy(CAUSE)).alias("total"))
    return running.groupBy(CAUSE).agg(
        F.first("total").cast("bigint").alias("drivers"),
        F.min(F.when(F.col("running") * 2 >= F.col("total"), age)).alias("median_age"),
        F.min(F.when(F.col("running") * 10 >= F.col("total") * 9, age)).alias("p90_age"),
    )
