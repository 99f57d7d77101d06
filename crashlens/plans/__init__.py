"""Plans: reports over staged tables, ingest runs, staged-table refresh and the daily cycle."""
