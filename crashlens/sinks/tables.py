"""Writers for raw tables, the dated archive and year-partitioned staged tables.

All writes are distributed: every task writes its own files and the commit
protocol publishes them at job end, so a lost executor's task is simply rerun.

A view keeps the list of files that its tables had when it was defined. The
writers of raw and staged tables therefore have published views list their
files anew, so that a view shows what was written last.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crashlens.settings import unique_name

# Upper bound on rows per written file, so hot partitions split into several files.
MAX_RECORDS_PER_FILE = 2_000_000

# Session setting that names the published views, which live as long as the session.
PUBLISHED_VIEWS = "crashlens.publishedViews"


def follow_writes(spark: SparkSession, views: list[str]) -> None:
    """Have the writers of this module keep the given views current."""
    known = [v for v in spark.conf.get(PUBLISHED_VIEWS, "").split(",") if v]
    spark.conf.set(PUBLISHED_VIEWS, ",".join(dict.fromkeys([*known, *views])))


def refresh_published(spark: SparkSession) -> None:
    """List the files under all published views anew; views dropped since are forgotten."""
    views = [v for v in spark.conf.get(PUBLISHED_VIEWS, "").split(",") if v]
    kept = [v for v in views if spark.catalog.tableExists(v)]
    for view in kept:
        spark.catalog.refreshTable(view)
    if kept != views:
        spark.conf.set(PUBLISHED_VIEWS, ",".join(kept))


def append_to_table(df: DataFrame, table: str, path: str) -> None:
    """Append rows to a named Parquet table stored at ``path``, without deduplicating.

    The first append creates the table; a repeated load doubles its rows.
    """
    (df.write.mode("append").format("parquet").option("path", path)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).saveAsTable(table))
    refresh_published(df.sparkSession)


def write_dated_archive(df: DataFrame, path: str, run_date: str = "run_date",
                        by_mode: bool = True) -> None:
    """Archive records as gzip Parquet partitioned by run year, month and day.

    A rerun of a run date replaces that day's partition and leaves other days
    alone (dynamic partition overwrite). Bulk and daily runs of one date go to
    separate run_mode folders, so neither replaces the other.
    """
    dated = (
        df.withColumn("ingest_year", F.year(run_date))
        .withColumn("ingest_month", F.month(run_date))
        .withColumn("ingest_day", F.dayofmonth(run_date))
        .drop(run_date)
    )
    parts = (["run_mode"] if by_mode else []) + ["ingest_year", "ingest_month", "ingest_day"]
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*parts).parquet(path))


def write_year_partitioned(df: DataFrame, path: str, partition: str = "crash_year") -> None:
    """Write a whole table partitioned by year, replacing previous contents.

    NULL years get their own partition. Rows are rebalanced by year: large years
    are split over several tasks and small ones share a task, so the number of files
    follows the size of the data.
    """
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(partition).parquet(path))
    refresh_published(df.sparkSession)


def overwrite_touched_partitions(df: DataFrame, path: str, partition: str = "crash_year") -> None:
    """Replace exactly the partitions that occur in ``df``; other partitions stay."""
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(partition).parquet(path))
    refresh_published(df.sparkSession)


# Folder value Spark writes for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def clear_partitions(spark: SparkSession, table: str, path: str, columns: list[tuple[str, str]],
                     partition: str, values: list) -> None:
    """Empty the given partitions of a Parquet table with static overwrites.

    Dynamic overwrite never clears a partition that receives no rows, so a
    partition left empty by a refresh is overwritten statically with nothing.
    The table is declared over the same folder with the partition column as
    text, so the NULL partition can be named by its folder value too.
    """
    if not values:
        return
    declared = ", ".join(f"`{c}` {'string' if c == partition else t}" for c, t in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({declared}) "
              f"USING parquet PARTITIONED BY ({partition}) LOCATION '{path}'")
    data_columns = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in columns if c != partition)
    for v in values:
        value = NULL_PARTITION if v is None else str(int(v))
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition} = '{value}') "
                  f"SELECT {data_columns} WHERE false")
    refresh_published(spark)


def stored_partitions(spark: SparkSession, path: str, partitions: str) -> list[Row]:
    """The partitions of a Parquet table, one row each; none if nothing is stored at ``path``.

    ``partitions`` declares the partition columns, such as ``run_mode string, ingest_year int``.
    No other column is read.
    """
    try:
        return spark.read.schema(partitions).parquet(path).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def empty_partitions(spark: SparkSession, path: str, partitions: list[Row]) -> None:
    """Remove all rows of the given partitions, as ``stored_partitions`` returns them.

    Each is overwritten with nothing, through a table declared over the folder for that purpose.
    """
    if not partitions:
        return
    names, table = partitions[0].__fields__, unique_name("emptied")
    declared = ", ".join(f"`{n}` string" for n in names)
    spark.sql(f"CREATE TABLE {table} (nothing string, {declared}) USING parquet PARTITIONED BY ({', '.join(names)}) LOCATION '{path}'")
    for row in partitions:
        values = ", ".join(f"`{n}` = '{NULL_PARTITION if row[n] is None else row[n]}'" for n in names)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({values}) SELECT CAST(NULL AS string) WHERE false")
    spark.sql(f"DROP TABLE {table}")  # the files stay, as the table only names their folder
