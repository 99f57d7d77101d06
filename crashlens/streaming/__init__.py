"""Structured Streaming jobs over landed API pages.

Pages are read as a file stream of landed page files; each page is counted
once across the whole stream (streaming deduplication on the page key, whose
state holds only keys), and records go to exactly-once Parquet tables or to
result tables replaced on every micro-batch.
"""

from crashlens.streaming.ingest import (
    StreamPaths, page_stream, record_stream, start_ingest, start_quarantine,
)
from crashlens.streaming.aggregates import (
    start_daily_counts, start_dedupe_by_key, start_drivers_by_sex, start_severity_by_cause,
)
from crashlens.streaming.joins import start_crash_people_join

__all__ = [
    "StreamPaths", "page_stream", "record_stream", "start_crash_people_join", "start_daily_counts", "start_dedupe_by_key",
    "start_drivers_by_sex", "start_ingest", "start_quarantine", "start_severity_by_cause",
]
