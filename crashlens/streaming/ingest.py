"""Ingest landed pages as they arrive, each page once, resuming from a checkpoint.

Ingest streams page keys only: the fetch that counts for each page is chosen
by key, and its body is then read from the landed file where it lies, so bodies
are never shuffled. Each micro-batch writes its own folder of the raw table and
the checkpoint records which landed files it read. A stream stopped at any
point (even during a write) and restarted from its checkpoint writes the
unfinished folder anew and ends with every record exactly once; a restart with
no new pages adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.ingest import drop_record_fields
from crashlens.schemas import FEED_PAGES_SCHEMA, RAW_COLUMNS_BY_DATASET
from crashlens.settings import Dataset
from crashlens.sources.pages import BROADCAST_PAGE_LIMIT, PAGE_KEY, RECORD_SCHEMA, usable_fetch

# Where a landed fetch lies: its file and its place in that file.
PLACE = ["landed_file", "landed_row"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job writes its output and keeps its checkpoint."""

    output: str
    checkpoint: str


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed page fetches as a stream; ``source`` is a folder or glob of Parquet files."""
    reader = spark.readStream.schema(FEED_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def counted_page_stream(pages: DataFrame, dataset: Dataset) -> DataFrame:
    """Usable fetches of one dataset, one per page over the whole stream.

    Usable fetches of one page are identical, so keeping the first to arrive
    is exact. The deduplication state holds one page key per page.
    """
    usable = pages.where((F.col("dataset_key") == dataset.dataset_key) & usable_fetch(pages))
    return usable.dropDuplicates(PAGE_KEY)


def record_stream(pages: DataFrame, dataset: Dataset) -> DataFrame:
    """The records of the counted pages as raw string columns plus run_mode and run_date."""
    return page_rows(counted_page_stream(pages, dataset), dataset)


def page_rows(pages: DataFrame, dataset: Dataset) -> DataFrame:
    """The records inside the given pages as raw string columns plus run_mode and run_date."""
    declared = RAW_COLUMNS_BY_DATASET[dataset.dataset_name]
    records = pages.select(
        "run_mode", "run_date", F.explode(F.from_json("body", RECORD_SCHEMA)).alias("record"))
    record = drop_record_fields(F.col("record"), dataset.drop_columns)
    return records.select(*[record.getItem(c).alias(c) for c in declared], "run_mode", "run_date")


def with_place(pages: DataFrame) -> DataFrame:
    """Pages with the file and row they were landed in."""
    return pages.select("*", F.col("_metadata.file_path").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1]))


def landed_pages(chosen: DataFrame, broadcast_limit: int = BROADCAST_PAGE_LIMIT) -> DataFrame:
    """The whole pages at the given places, read from their landed files.

    Only the files of one micro-batch are named. The places are broadcast up to ``broadcast_limit`` pages;
    beyond it the join shuffles.
    """
    spark = chosen.sparkSession
    files = [unquote(r[0]) for r in chosen.select(PLACE[0]).distinct().collect()]
    if not files:
        return spark.createDataFrame([], FEED_PAGES_SCHEMA)
    places = F.broadcast(chosen.select(PLACE)) if chosen.count() <= broadcast_limit else chosen.select(PLACE)
    return with_place(spark.read.schema(FEED_PAGES_SCHEMA).parquet(*files)).join(places, PLACE, "left_semi").drop(*PLACE)


def start_ingest(spark: SparkSession, source: str, dataset: Dataset, paths: StreamPaths,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending the dataset's records to a raw Parquet table, exactly once.

    The table has a partition column ``batch``, the micro-batch that wrote a row.
    """
    pages = with_place(page_stream(spark, source, max_files_per_trigger))
    usable = pages.where((F.col("dataset_key") == dataset.dataset_key) & usable_fetch(pages))
    chosen = usable.select(*PAGE_KEY, *PLACE).dropDuplicates(PAGE_KEY)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            page_rows(landed_pages(batch), dataset).write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = chosen.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(append)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_quarantine(spark: SparkSession, source: str, paths: StreamPaths,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of the pages without any usable fetch so far, one row per page.

    A page leaves the table once a usable fetch of it arrives. ``page_id``, ``http_status`` and ``reason``
    ('status' or 'parse') are those of its last fetch, ``fetches`` counts them. The state holds one row per page.
    """
    pages = page_stream(spark, source, max_files_per_trigger)
    last = F.max_by(F.struct("page_id", "http_status"), F.struct("fetched_at", "page_id"))
    fetched = pages.withColumn("usable", usable_fetch(pages)).groupBy(*PAGE_KEY).agg(
        F.bool_or("usable").alias("usable"), F.count("*").alias("fetches"), last.alias("last"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("http_status") == 200, "parse").otherwise("status").alias("reason")
        bad = batch.where("NOT usable").select(*PAGE_KEY, "fetches", "last.*")
        bad.select("*", reason).write.mode("overwrite").parquet(paths.output)

    writer = fetched.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint).foreachBatch(replace)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
