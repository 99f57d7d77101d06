"""Landed API pages: validity, one fetch per page, and the records inside.

Each row of the page table is one fetch of one page of one ingest run: the
page key is (dataset_key, run_mode, run_date, page_offset). A fetch is usable
when its status is 200 and its body parses as a JSON array. A page counts once
if any fetch of it is usable; usable fetches of one page are identical, so the
one with the smallest page_id stands for the page.

Bodies are the bulk of the data. They are not shuffled: the choice of one
fetch per page is made on (page key, page_id, usable) alone and applied back
with a semi-join. The chosen ids are broadcast when the number of fetches (an
upper bound on chosen pages, counted without reading any body) is under a
limit; beyond it the semi-join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.casts import to_timestamp_ntz
from crashlens.functions.dates import previous_day_cutoff

PAGE_KEY = ["dataset_key", "run_mode", "run_date", "page_offset"]
RECORD_SCHEMA = "array<map<string,string>>"
# Most chosen page ids broadcast to the scan side; each costs about 16 bytes.
BROADCAST_PAGE_LIMIT = 2_000_000


def valid_body(body: Column) -> Column:
    """True when the text parses as a JSON array (empty and truncated text do not)."""
    return F.json_array_length(body).isNotNull()


def usable_fetch(feed: DataFrame) -> Column:
    """True for a fetch with status 200 whose body parses as a JSON array."""
    return (feed["http_status"] == 200) & valid_body(feed["body"])


def fetch_flags(feed: DataFrame) -> DataFrame:
    """Page key, page_id, status and usability of every fetch, without bodies."""
    return feed.select(
        *PAGE_KEY, "page_id", "http_status",
        (F.col("http_status") == 200).alias("status_ok"),
        usable_fetch(feed).alias("usable"),
    )


def counted_fetches(feed: DataFrame, broadcast_limit: int = BROADCAST_PAGE_LIMIT,
                    flags: DataFrame | None = None) -> DataFrame:
    """One usable fetch per page: the usable fetch with the smallest page_id.

    There are never more chosen pages than fetches, and counting fetches reads
    only the small key columns, so that count decides whether the chosen ids
    may be broadcast. ``flags`` may pass in ``fetch_flags(feed)`` computed
    once for several uses.
    """
    chosen = (
        (flags if flags is not None else fetch_flags(feed)).where("usable")
        .groupBy(*PAGE_KEY).agg(F.min("page_id").alias("page_id"))
        .select("page_id")
    )
    if feed.select("page_id").count() <= broadcast_limit:
        chosen = F.broadcast(chosen)
    return feed.join(chosen, "page_id", "left_semi")


def page_records(fetches: DataFrame) -> DataFrame:
    """One row per record of the given fetches, as a map of field to text.

    Values keep their text: strings as sent, numbers as their digits, nested
    objects and arrays as compact JSON, and JSON null or absent fields as NULL.
    """
    parsed = fetches.select(
        "page_id", *PAGE_KEY,
        F.explode(F.from_json("body", RECORD_SCHEMA)).alias("record"),
    )
    return parsed


def dated_after_cutoff(df: DataFrame, date_column: str, run_date: Column) -> DataFrame:
    """Rows whose date text parses and is strictly after midnight of the day before run_date."""
    return df.where(to_timestamp_ntz(F.col(date_column)) > previous_day_cutoff(run_date))


def raw_rows_after(df: DataFrame, date_column: str, cutoff_date: str) -> DataFrame:
    """Raw rows dated strictly after midnight starting ``cutoff_date`` ('YYYY-MM-DD').

    The plain string comparison is a sound superset test (every ISO text of a
    later time sorts at or after the cutoff's date text), and Parquet can use
    it to skip row groups; the exact test on the parsed value follows it.
    """
    parsed = to_timestamp_ntz(F.col(date_column))
    cutoff = F.lit(cutoff_date).cast("date").cast("timestamp_ntz")
    return df.where((F.col(date_column) >= F.lit(cutoff_date)) & (parsed > cutoff))


def quarantine_bad_pages(feed: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Every unusable fetch, with why, and whether a usable fetch of its page exists."""
    flags = flags if flags is not None else fetch_flags(feed)
    page_ok = flags.groupBy(*PAGE_KEY).agg(F.max(F.col("usable").cast("int")).alias("page_usable"))
    bad = flags.where(~F.col("usable"))
    return (
        bad.join(page_ok, PAGE_KEY, "left")
        .select(
            "page_id", "dataset_key", "run_mode", "run_date", "page_offset", "http_status",
            F.when(F.col("status_ok"), F.lit("parse")).otherwise(F.lit("status")).alias("reason"),
            (F.col("page_usable") == 1).alias("superseded"),
        )
    )
