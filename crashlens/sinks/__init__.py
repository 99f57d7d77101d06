"""Sinks: raw-table appends, the dated archive and year-partitioned staged tables."""

from crashlens.sinks.tables import (
    append_to_table, clear_partitions, overwrite_touched_partitions, write_dated_archive,
    write_year_partitioned,
)

__all__ = [
    "append_to_table", "clear_partitions", "overwrite_touched_partitions",
    "write_dated_archive", "write_year_partitioned",
]
