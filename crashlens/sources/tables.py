"""Scan raw and settings tables by their logical names.

A ``TableSource`` maps logical table names (``crashes_data``, ``people_data``,
``feed_pages``, ``datasets``) to Parquet locations under one folder and reads
them with their declared schemas, so a field that is missing from a file comes
back as NULL instead of changing the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.staging import stage_crashes, stage_people
from crashlens.schemas import CRASH_RAW_SCHEMA, FEED_PAGES_SCHEMA, PEOPLE_RAW_SCHEMA
from crashlens.settings import Dataset, load_datasets

DECLARED_SCHEMAS = {
    "crashes_data": CRASH_RAW_SCHEMA,
    "people_data": PEOPLE_RAW_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "report_pages": FEED_PAGES_SCHEMA,
}


class TableSource:
    """Logical tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by logical name, with its declared schema when it has one."""
        reader = self.spark.read
        schema = DECLARED_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def raw(self, dataset_name: str) -> DataFrame:
        """Resolve a dataset's raw table through the settings table and scan it."""
        dataset = self.datasets()[dataset_name]
        return self.read(dataset.raw_table)

    def datasets(self) -> dict[str, Dataset]:
        return load_datasets(self.read("datasets"))

    def register_views(self, names=("crashes_data", "people_data", "feed_pages", "datasets")) -> None:
        """Expose tables to SQL under their logical names."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def register_staged_views(self) -> list[str]:
        """Expose the raw tables and their staged forms (stg_crashes, stg_people) to SQL.

        The staged views are definitions over the raw tables, typed on every
        read, so SQL written against the staged tables runs as it is.
        """
        self.register_views()
        stage_crashes(self.read("crashes_data")).createOrReplaceTempView("stg_crashes")
        stage_people(self.read("people_data")).createOrReplaceTempView("stg_people")
        return ["crashes_data", "people_data", "feed_pages", "datasets", "stg_crashes", "stg_people"]
