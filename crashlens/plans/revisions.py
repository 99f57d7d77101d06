"""The history of every record: what was on file, from when until when.

The stored table holds a row for each version, in the partition of the run date that it began. A later
run only adds its own partition: the next version's start ends the one before, which is worked out
when the history is read. So nothing that is stored is ever rewritten, and a run that failed or
changed is simply added again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.versions import last_returned
from crashlens.schemas import KEY_BY_DATASET, RAW_COLUMNS_BY_DATASET
from crashlens.settings import cut_lineage
from crashlens.sinks.tables import MAX_RECORDS_PER_FILE, empty_partitions, stored_partitions


class LaterRunsOnFile(ValueError):
    """Raised when runs are added that precede stored ones."""


class RevisionHistory:
    """The version history of one dataset (``crashes`` or ``people``) at ``path``."""

    def __init__(self, spark: SparkSession, path: str, dataset_name: str = "crashes"):
        self.spark, self.path = spark, path
        self.key, self.columns = KEY_BY_DATASET[dataset_name], RAW_COLUMNS_BY_DATASET[dataset_name]

    def _versions(self) -> DataFrame:
        declared = ", ".join(f"`{c}` string" for c in self.columns)
        return self.spark.read.schema(f"{declared}, version int, digest string, valid_from date").parquet(self.path)

    def read(self) -> DataFrame:
        """Every version with ``version`` (from 1 per key), ``valid_from`` and ``valid_to`` (NULL for the newest)."""
        following = Window.partitionBy(self.key).orderBy("version")
        return self._versions().select(*self.columns, "version", "valid_from", F.lead("valid_from").over(following).alias("valid_to"))

    def add(self, records: DataFrame) -> None:
        """Add the records of one or more runs, which must not precede runs on file.

        ``records`` has the raw columns, ``run_mode``, ``run_date``, ``page_offset`` and ``at``; those without a
        key are left out. If a run returns a key several times, its last record counts. A record begins a version
        if any column differs from the key's record before. Adding the newest runs again replaces them.
        """
        dates: list[date] = [r.run_date for r in records.select("run_date").distinct().collect()]
        if not dates:
            return
        stored = stored_partitions(self.spark, self.path, "valid_from date")
        if any(p.valid_from > max(dates) for p in stored):
            raise LaterRunsOnFile(f"runs after {max(dates)} are on file: add those again, too")
        digest = F.sha2(F.to_json(F.struct(*self.columns)), 256)  # absent fields are left out, so NULL differs from empty text
        rows = last_returned(records, self.key, "run_date").select(*self.columns, "run_date", digest.alias("digest"))
        if any(p.valid_from < min(dates) for p in stored):
            known = self._versions().where(F.col("valid_from") < F.lit(min(dates))).groupBy(self.key).agg(
                F.max("version").alias("last_version"), F.max_by("digest", "version").alias("last_digest"))
            rows = rows.join(known, self.key, "left")
        else:
            rows = rows.select("*", F.lit(0).alias("last_version"), F.lit(None).cast("string").alias("last_digest"))

        in_order = Window.partitionBy(self.key).orderBy("run_date")
        before = F.coalesce(F.lag("digest").over(in_order), "last_digest")
        begins = rows.withColumn("begins", ~F.col("digest").eqNullSafe(before))
        version = F.coalesce("last_version", F.lit(0)) + F.count_if("begins").over(in_order)
        versions = begins.withColumn("version", version.cast("int")).where("begins")
        # The new versions follow from stored ones, whose partitions may be replaced below.
        versions = cut_lineage(versions.select(*self.columns, "version", "digest", F.col("run_date").alias("valid_from")))
        empty_partitions(self.spark, self.path, [p for p in stored if p.valid_from >= min(dates)])
        (versions.hint("rebalance", "valid_from").write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("valid_from").parquet(self.path))
