"""Join crash and person records as both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.settings import Dataset
from crashlens.sources.pages import PAGE_KEY, RECORD_SCHEMA, usable_fetch
from crashlens.streaming.ingest import StreamPaths, page_stream

KEY = "crash_record_id"


def _timed_records(pages: DataFrame, dataset: Dataset, fields: list[str], time: str, lateness: str) -> DataFrame:
    """Keyed records of a dataset's pages, each page once, with their run's midnight as event time.

    Days are counted in UTC, so that seven of them are always the same span. Page keys older than the watermark are
    forgotten.
    """
    midnight = F.timestamp_seconds(F.unix_date("run_date") * F.lit(86_400))
    usable = pages.where((F.col("dataset_key") == dataset.dataset_key) & usable_fetch(pages))
    once = usable.withColumn(time, midnight).withWatermark(time, lateness).dropDuplicates([*PAGE_KEY, time])
    records = once.select(time, F.explode(F.from_json("body", RECORD_SCHEMA)).alias("record"))
    return records.select(time, *[F.col("record")[c].alias(c) for c in (KEY, *fields)]).where(F.col(KEY).isNotNull())


def start_crash_people_join(spark: SparkSession, source: str, crashes: Dataset, people: Dataset, paths: StreamPaths, days: int = 7,
                            lateness: str = "1 day", trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every pair of a crash and a person record with one crash key and run dates at most ``days`` apart.

    Either may arrive first. Pages arrive run after run; those of a run that is more than ``lateness`` behind the newest are
    too late. A record leaves the state once no partner can arrive any more, so the state holds the records of
    about ``days`` runs.
    """
    def side(dataset: Dataset, fields: list[str], time: str) -> DataFrame:
        return _timed_records(page_stream(spark, source, max_files_per_trigger), dataset, fields, time, lateness)

    c = side(crashes, ["prim_contributory_cause", "most_severe_injury"], "crash_run").alias("c")
    p = side(people, ["person_id", "person_type", "injury_classification"], "person_run").alias("p")
    within = F.expr(f"person_run BETWEEN crash_run - INTERVAL {24 * days} HOURS AND crash_run + INTERVAL {24 * days} HOURS")
    dates = [F.date_from_unix_date((F.unix_seconds(t) / 86_400).cast("int")).alias(f"{t}_date") for t in ("crash_run", "person_run")]
    pairs = c.join(p, (F.col(f"c.{KEY}") == F.col(f"p.{KEY}")) & within).select(
        f"c.{KEY}", "person_id", "person_type", "injury_classification", "prim_contributory_cause", "most_severe_injury", *dates)
    writer = pairs.writeStream.format("parquet").outputMode("append").option("path", paths.output).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
