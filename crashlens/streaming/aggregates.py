"""Stateful streams over the page stream: dedupe by key, report tables, daily counts.

Report streams keep their running aggregate in the state store (one row per
report key) and, on every micro-batch, replace a small result table computed
from the complete aggregate. Replaying a micro-batch after a failure rewrites
the same table, so the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.casts import to_timestamp_ntz
from crashlens.functions.numeric import percentage, round_half_away
from crashlens.operators.filters import is_driver, real_number
from crashlens.operators.staging import stage_crashes, stage_people
from crashlens.settings import Dataset
from crashlens.streaming.ingest import StreamPaths, page_stream, record_stream

CAUSE = "prim_contributory_cause"


def _replace_table(path: str, finish):
    """A foreachBatch function that overwrites ``path`` with finish(batch), which may use its batch several times."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            finish(batch).write.mode("overwrite").parquet(path)
        finally:
            batch.unpersist()
    return write


def _start(df: DataFrame, mode: str, paths: StreamPaths, finish, trigger) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_replace_table(paths.output, finish)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_drivers_by_sex(spark: SparkSession, source: str, people: Dataset, paths: StreamPaths,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the drivers-by-sex shares current as people records stream in."""
    staged = stage_people(record_stream(page_stream(spark, source), people))
    counts = staged.where(is_driver(F.col("person_type"))).groupBy("sex").agg(
        F.count("sex").alias("n"), F.count(F.lit(1)).alias("rows"))

    def finish(batch: DataFrame) -> DataFrame:
        total = batch.agg(F.sum("rows")).scalar()
        return batch.select("sex", percentage(F.col("n"), total).alias("percentage"))

    return _start(counts, "complete", paths, finish, trigger)


def start_severity_by_cause(spark: SparkSession, source: str, crashes: Dataset, paths: StreamPaths,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep the severity ratio per primary cause current as crash records stream in."""
    staged = stage_crashes(record_stream(page_stream(spark, source), crashes))
    sums = staged.where(real_number(F.col("injuries_incapacitating"))).groupBy(CAUSE).agg(
        F.sum("injuries_incapacitating").alias("num"), F.sum("injuries_total").alias("den"))

    def finish(batch: DataFrame) -> DataFrame:
        ratio = F.when(F.col(CAUSE).isNotNull(), round_half_away(percentage(F.col("num"), F.col("den"))))
        return batch.select(CAUSE, ratio.alias("severity_ratio"))

    return _start(sums, "complete", paths, finish, trigger)


def start_dedupe_by_key(spark: SparkSession, source: str, crashes: Dataset, paths: StreamPaths,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each crash once, however many loads return it.

    The seen keys live in the checkpointed state store, so they survive a
    restart; records without a key are dropped.
    """
    records = record_stream(page_stream(spark, source, max_files_per_trigger), crashes)
    once = (records.where(F.col("crash_record_id").isNotNull())
            .dropDuplicates(["crash_record_id"])
            .select("crash_record_id", "crash_date", "injuries_total", "run_date"))
    writer = (once.writeStream.format("parquet").outputMode("append")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_daily_counts(spark: SparkSession, source: str, crashes: Dataset, paths: StreamPaths,
                       lateness: str = "2 days", trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count distinct crashes per crash day, with a lateness bound on crash time.

    A crash record arriving after the watermark (the newest crash time seen,
    minus ``lateness``) has passed its day is dropped; repeated records of a
    crash within the bound count once. A day's count is emitted once the
    watermark passes the day's end, and never changes afterwards.
    """
    records = record_stream(page_stream(spark, source, max_files_per_trigger), crashes)
    # Event time must be a zoned timestamp: read the zone-less wall time as UTC,
    # so day windows fall on the crash's own calendar days in any session zone.
    crash_ts = F.timestamp_seconds(F.unix_timestamp(to_timestamp_ntz(F.col("crash_date"))))
    timed = (records.select("crash_record_id", crash_ts.alias("crash_ts"))
             .where(F.col("crash_ts").isNotNull() & F.col("crash_record_id").isNotNull())
             .withWatermark("crash_ts", lateness))
    once = timed.dropDuplicatesWithinWatermark(["crash_record_id"])
    counts = once.groupBy(F.window("crash_ts", "1 day").alias("day")).agg(F.count(F.lit(1)).alias("crashes"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int"))
    out = counts.select(day.alias("crash_day"), "crashes")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
