"""Sources: raw tables by logical name, and landed API pages."""

from crashlens.sources.pages import counted_fetches, dated_after_cutoff, page_records, quarantine_bad_pages, valid_body
from crashlens.sources.tables import TableSource

__all__ = ["TableSource", "counted_fetches", "dated_after_cutoff", "page_records", "quarantine_bad_pages", "valid_body"]
