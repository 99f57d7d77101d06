"""Ingest runs: landed API pages to the dated archive and the raw tables.

One function serves both datasets and both run modes. A bulk run takes every
record of its counted pages; a daily run keeps the records dated after the
start of the day before its run date. Records are parsed once, written to the
archive (gzip Parquet, partitioned by run mode and run date), and the raw table
is then appended from the archive partitions just written, so no page is
parsed twice.

Fields the raw table does not declare are kept in the archive, in the map
column ``extra_fields``; fields named in the dataset's drop list are removed
everywhere, and removing a field that is absent is not an error.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.casts import to_timestamp_ntz
from crashlens.functions.dates import previous_day_cutoff
from crashlens.schemas import RAW_COLUMNS_BY_DATASET
from crashlens.settings import Dataset
from crashlens.sinks.tables import append_to_table, empty_partitions, stored_partitions, write_dated_archive
from crashlens.sources.pages import (
    BROADCAST_PAGE_LIMIT, RECORD_SCHEMA, counted_fetches, dated_after_cutoff, fetch_flags, page_records,
    quarantine_bad_pages,
)

ARCHIVE_PARTITIONS = "run_mode string, ingest_year int, ingest_month int, ingest_day int"


def drop_record_fields(record: Column, names) -> Column:
    """A record map without the named fields; absent names are ignored."""
    names = list(names)
    if not names:
        return record
    dropped = F.array(*[F.lit(n) for n in names])
    return F.map_filter(record, lambda k, v: ~F.array_contains(dropped, k))


def extra_fields(record: Column, declared: list[str]) -> Column:
    """The fields of a record map that the raw table does not declare."""
    known = F.array(*[F.lit(c) for c in declared])
    return F.map_filter(record, lambda k, v: ~F.array_contains(known, k))


def dataset_pages(feed: DataFrame, dataset: Dataset, run_mode: str | None,
                  run_dates: list | None = None) -> DataFrame:
    """The fetches of one dataset (and run mode, and run dates), before any body is parsed."""
    pages = feed.where(F.col("dataset_key") == dataset.dataset_key)
    if run_mode is not None:
        pages = pages.where(F.col("run_mode") == run_mode)
    if run_dates:
        pages = pages.where(F.col("run_date").isin([F.lit(d).cast("date") for d in run_dates]))
    return pages


def extract_records(feed: DataFrame, dataset: Dataset, run_mode: str | None,
                    run_dates: list | None = None, with_extras: bool = False,
                    broadcast_limit: int = BROADCAST_PAGE_LIMIT, windowed: bool = True,
                    flags: DataFrame | None = None) -> DataFrame:
    """Records of the counted pages as raw string columns plus run_mode and run_date.

    Daily runs keep only records dated after the start of the day before the
    run date, unless ``windowed`` is false. With ``with_extras`` the
    undeclared fields ride along in ``extra_fields``.
    """
    declared = RAW_COLUMNS_BY_DATASET[dataset.dataset_name]
    records = page_records(counted_fetches(dataset_pages(feed, dataset, run_mode, run_dates),
                                           broadcast_limit, flags))
    record = drop_record_fields(F.col("record"), dataset.drop_columns)
    cols = [record.getItem(c).alias(c) for c in declared] + [F.col("run_mode"), F.col("run_date")]
    if with_extras:
        cols.append(extra_fields(record, declared).alias("extra_fields"))
    out = records.select(*cols)
    if not windowed:
        return out
    if run_mode == "daily":
        out = dated_after_cutoff(out, dataset.date_column, F.col("run_date"))
    elif run_mode is None:
        daily = F.col("run_mode") == "daily"
        out = out.where(~daily | (to_timestamp_ntz(F.col(dataset.date_column))
                                  > previous_day_cutoff(F.col("run_date"))))
    return out


def placed_records(feed: DataFrame, dataset: Dataset, with_extras: bool = False) -> DataFrame:
    """Every record of the counted pages of all runs, with its place in its run.

    Raw string columns, then ``run_mode``, ``run_date``, ``page_offset`` and ``at``, the position in the
    page; with ``with_extras`` the undeclared fields too. No daily window applies.
    """
    declared = RAW_COLUMNS_BY_DATASET[dataset.dataset_name]
    records = counted_fetches(dataset_pages(feed, dataset, None)).select(
        "run_mode", "run_date", "page_offset", F.posexplode(F.from_json("body", RECORD_SCHEMA)).alias("at", "record"))
    record = drop_record_fields(F.col("record"), dataset.drop_columns)
    extras = [extra_fields(record, declared).alias("extra_fields")] if with_extras else []
    return records.select(*[record.getItem(c).alias(c) for c in declared], "run_mode", "run_date", "page_offset", "at", *extras)


def as_date(day: date | str) -> date:
    return date.fromisoformat(day) if isinstance(day, str) else day


def clear_archived_runs(spark: SparkSession, archive_path: str, run_mode: str | None, dates: list) -> None:
    """Empty the archived days of these runs, so that a rerun that finds fewer records leaves none behind."""
    runs = [p for p in stored_partitions(spark, archive_path, ARCHIVE_PARTITIONS)
            if run_mode in (None, p.run_mode) and date(p.ingest_year, p.ingest_month, p.ingest_day) in dates]
    empty_partitions(spark, archive_path, runs)


@dataclass
class IngestResult:
    archive_path: str
    raw_table: str
    raw_path: str
    quarantine_path: str


def read_archive(spark: SparkSession, archive_path: str, columns: list[str],
                 run_mode: str | None = None, run_dates: list | None = None) -> DataFrame:
    """Archive rows with run_date rebuilt from the partition columns.

    Filters on run_mode and the date parts prune the archive's partitions.
    """
    fields = [f"`{c}` {'map<string,string>' if c == 'extra_fields' else 'string'}" for c in columns]
    parts = ["run_mode string", *(f"ingest_{p} int" for p in ("year", "month", "day"))]
    arc = spark.read.schema(", ".join(fields + parts)).parquet(archive_path)
    if run_mode is not None:
        arc = arc.where(F.col("run_mode") == run_mode)
    run_date = F.make_date("ingest_year", "ingest_month", "ingest_day")
    if run_dates:
        arc = arc.where(run_date.isin([F.lit(d).cast("date") for d in run_dates]))
    return arc.select(*columns, "run_mode", run_date.alias("run_date"))


def ingest_run(spark: SparkSession, feed: DataFrame, dataset: Dataset, run_mode: str | None,
               archive_root: str, raw_table: str, raw_path: str,
               run_dates: list | None = None,
               broadcast_limit: int = BROADCAST_PAGE_LIMIT) -> IngestResult:
    """Run one ingest: quarantine bad fetches, archive the records, append the raw table.

    ``run_dates`` limits the run to some dates; by default every run date of
    the run mode found in the landed pages is ingested, each into its own
    archive partition, which is what running the days one by one would give.
    With ``run_mode`` None, bulk and daily runs are ingested together (daily
    records still windowed by their run date).
    """
    declared = RAW_COLUMNS_BY_DATASET[dataset.dataset_name]
    pages = dataset_pages(feed, dataset, run_mode, run_dates)
    # Status and parse check of every fetch, one small row each, shared by the
    # quarantine and the choice of one fetch per page.
    flags = fetch_flags(pages).cache()
    quarantine_path = f"{archive_root}/_quarantine/{dataset.archive_prefix}"
    (quarantine_bad_pages(pages, flags).where(~F.coalesce(F.col("superseded"), F.lit(False)))
     .write.mode("append").parquet(quarantine_path))

    batch = extract_records(feed, dataset, run_mode, run_dates, with_extras=True,
                            broadcast_limit=broadcast_limit, flags=flags)
    archive_path = f"{archive_root}/{dataset.archive_prefix}"
    # Only the runs of this call are replaced and appended: the archive may hold earlier ones. One date per run.
    dates = [r.run_date for r in pages.select("run_date").distinct().collect()]
    clear_archived_runs(spark, archive_path, run_mode, [*dates, *map(as_date, run_dates or [])])
    # Large runs are split over several tasks, small ones share a task.
    write_dated_archive(batch.hint("rebalance", "run_mode", "run_date"), archive_path)
    if dates:
        written = read_archive(spark, archive_path, declared, run_mode, dates)
        append_to_table(written.select(*declared), raw_table, raw_path)
    flags.unpersist()
    return IngestResult(archive_path, raw_table, raw_path, quarantine_path)
