"""Jobs over the runs that ask the API for what was reported or corrected since the run before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.casts import to_timestamp_ntz
from crashlens.operators.skew import skew_safe_join
from crashlens.operators.versions import last_returned
from crashlens.plans.hotspots import PLAIN_DECIMAL
from crashlens.plans.streets import MINUTE, wall_micros
from crashlens.schemas import DECIMAL
from crashlens.sinks.tables import empty_partitions, stored_partitions

KEY = "crash_record_id"
AGREEING = ["first_crash_type", "weather_condition", "lighting_condition", "trafficway_type", "prim_contributory_cause"]
AS_KNOWN = ["prim_contributory_cause", "most_severe_injury", "injuries_total", "damage"]


def people_with_crash_as_known(people: DataFrame, crashes: DataFrame, columns: list[str] = AS_KNOWN) -> DataFrame:
    """Each person record beside the crash as it was on file at the end of the record's run date.

    Both inputs are records with their place (``placed_records``). The crash side becomes one row per key with a
    version per run date, so the join only meets equal keys, however unevenly people spread over
    crashes. ``known_since`` is the run date of the version; person records without one keep NULLs.
    """
    versions = last_returned(crashes, KEY, "run_date").select(KEY, F.struct(F.col("run_date").alias("known_since"), *columns).alias("version"))
    by_key = versions.groupBy(KEY).agg(F.array_sort(F.collect_list("version")).alias("versions"))
    joined = skew_safe_join(people.select("person_id", KEY, "run_date"), by_key, KEY, "left")
    known = F.filter("versions", lambda v: v["known_since"] <= F.col("run_date"))
    version = F.try_element_at(known, F.lit(-1))
    return joined.select("person_id", KEY, "run_date", *[version[c].alias(c) for c in ("known_since", *columns)])


def double_reports(crashes: DataFrame, minutes: int = 15, degrees: str = "0.0005", agreeing: int = 4) -> DataFrame:
    """Pairs of crash keys that seem to be one crash reported twice.

    Only the last record of each key counts. Two crashes pair if they are at most ``minutes`` and ``degrees`` (of
    latitude and of longitude) apart and agree in at least ``agreeing`` of ``AGREEING``; NULL agrees with nothing.
    Each crash is placed in a cell of that size in time and space, and only compared with crashes in its own
    and the adjacent cells. Returns ``first_key`` (the smaller one), ``second_key`` and ``agreeing``.
    """
    def plain(text: Column) -> Column:
        return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,18)"))

    size = F.lit(degrees).cast(DECIMAL)
    last = last_returned(crashes, KEY).select(
        KEY, wall_micros(to_timestamp_ntz(F.col("crash_date"))).alias("at"), plain(F.col("latitude")).alias("lat"), plain(F.col("longitude")).alias("lon"), *AGREEING)
    last = last.where("at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    cells = [F.floor(F.col("at") / (minutes * MINUTE)), *[F.floor(F.col(c) / size).cast("long") for c in ("lat", "lon")]]
    placed = last.select("*", *[c.alias(f"cell{i}") for i, c in enumerate(cells)])
    around = placed
    for i in range(3):
        around = around.withColumn(f"cell{i}", F.explode(F.array(*[F.col(f"cell{i}") + step for step in (-1, 0, 1)])))

    a, b = placed.alias("a"), around.alias("b")
    agree = sum(F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(False)).cast("int") for c in AGREEING)
    near = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= most for c, most in (("at", F.lit(minutes * MINUTE)), ("lat", size), ("lon", size))]
    same_cell = [F.col(f"a.cell{i}") == F.col(f"b.cell{i}") for i in range(3)]
    pairs = a.join(b, [*same_cell, *near, F.col(f"a.{KEY}") < F.col(f"b.{KEY}"), agree >= agreeing])
    return pairs.select(F.col(f"a.{KEY}").alias("first_key"), F.col(f"b.{KEY}").alias("second_key"), agree.alias("agreeing"))


class DailyKeySketches:
    """Stored summaries of the distinct keys of each run date, for counts over any period.

    Each is a HyperLogLog sketch of bounded size (16 KB with the default ``precision``, for a standard error of 0.8%). Sketches merge, so
    a period is answered without reading any record.
    """

    def __init__(self, spark: SparkSession, path: str, precision: int = 14):
        self.spark, self.path, self.precision = spark, path, precision

    def add(self, records: DataFrame, key: str = KEY) -> None:
        """Store the summary of each run date in ``records``, in place of an earlier one of that date."""
        dates = {r.run_date for r in records.select("run_date").distinct().collect()}
        empty_partitions(self.spark, self.path, [p for p in stored_partitions(self.spark, self.path, "run_date date") if p.run_date in dates])
        sketches = records.where(F.col(key).isNotNull()).groupBy("run_date").agg(F.hll_sketch_agg(key, self.precision).alias("keys"))
        sketches.coalesce(1).write.mode("append").partitionBy("run_date").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema("keys binary, run_date date").parquet(self.path)

    def distinct_by_period(self) -> DataFrame:
        """Estimated distinct keys for every period that begins and ends on a stored run date."""
        days = self.read()
        starts = days.select(F.col("run_date").alias("from_date"))
        periods = days.join(F.broadcast(starts), F.col("from_date") <= F.col("run_date"))  # one row per run date on either side
        onward = Window.partitionBy("from_date").orderBy("run_date")
        counts = F.hll_sketch_estimate(F.hll_union_agg("keys").over(onward))
        return periods.select("from_date", F.col("run_date").alias("to_date"), counts.cast("double").alias("distinct_crashes"))
