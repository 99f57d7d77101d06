"""Take a field that the API began to send into a raw table that lacks it.

The raw table is partitioned by run. New columns are declared in the catalog, where the rows loaded
so far read as NULL; then the runs whose archived records have one of the fields are loaded
again from the archive, run by run of the table. Runs without the field stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.settings import cut_lineage
from crashlens.sinks.tables import MAX_RECORDS_PER_FILE

RUN = ["run_mode", "run_date"]


def append_runs(records: DataFrame, table: str, path: str) -> None:
    """Append records to a raw table partitioned by run, which the first append creates at ``path``.

    Columns that the table declares and ``records`` lacks are filled from ``extra_fields``, so that loads
    made after a field was taken in fill its column as well.
    """
    spark = records.sparkSession
    columns = spark.table(table).columns if spark.catalog.tableExists(table) else [c for c in records.columns if c != "extra_fields"]
    rows = records.select(*[F.col(c) if c in records.columns else F.col("extra_fields")[c].alias(c) for c in columns])
    (rows.hint("rebalance", *RUN).write.mode("append").format("parquet").option("path", path)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*RUN).saveAsTable(table))


def _numbered_copies(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add a digest of the given columns and the number of each row among those that agree in all of them."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    copies = Window.partitionBy(*RUN, "digest").orderBy(F.lit(0))
    return rows.withColumn("digest", digest).withColumn("copy", F.row_number().over(copies))


def widen_raw_table(spark: SparkSession, table: str, path: str, archive: DataFrame, fields: list[str]) -> list:
    """Add string columns for ``fields`` to a raw table and fill them from the archive.

    ``archive`` has the table's columns and ``extra_fields``, a map of what the API sent beyond them. Each stored row takes
    the values of its own record: rows match by run and by all their columns, and rows that agree
    in all of them take one of their records' values each. No row is lost, added or changed otherwise, and rows
    that the archive lacks keep NULL. Running it again changes nothing. Returns the runs that were rewritten.
    """
    old = [c for c in spark.table(table).columns if c not in (*fields, *RUN)]
    missing = [f for f in fields if f not in spark.table(table).columns]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f}` string' for f in missing)})")
    extras = F.map_filter("extra_fields", lambda k, v: k.isin(fields) & v.isNotNull())
    sent = archive.select(*old, *RUN, *[extras[f].alias(f) for f in fields])
    runs = cut_lineage(sent.where(" OR ".join(f"`{f}` IS NOT NULL" for f in fields)).select(*RUN).distinct())
    found = F.broadcast(runs)  # one row per run

    stored = _numbered_copies(spark.table(table).select(*old, *RUN).join(found, RUN, "left_semi"), old)
    values = _numbered_copies(sent.join(found, RUN, "left_semi"), old).select(*RUN, "digest", "copy", *fields)
    filled = stored.join(values, [*RUN, "digest", "copy"], "left").select(*old, *fields, *RUN)
    columns = spark.table(table).columns
    # The rows are read from the partitions that they replace, so they are written down first.
    (cut_lineage(filled).select(*columns).hint("rebalance", *RUN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*RUN).parquet(path))
    spark.catalog.refreshTable(table)
    return runs.collect()
