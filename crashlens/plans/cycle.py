"""The daily cycle: ingest both daily increments, refresh both staged tables,
run the staging assertions, then recompute the six reports.

A ``Lake`` names where one deployment keeps its archive, raw tables and
staged tables. ``bootstrap`` fills an empty lake from the bulk loads and the
daily loads before a date; ``run_day`` then performs one day's cycle and
returns a summary with one row per step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import quality
from crashlens.operators.staging import stage_crashes, stage_people
from crashlens.plans import reports
from crashlens.plans.ingest import ingest_run, read_archive
from crashlens.plans.refresh import BATCH, refresh_staged, replay_loads, stage_loads
from crashlens.schemas import KEY_BY_DATASET, RAW_COLUMNS_BY_DATASET
from crashlens.settings import Dataset, unique_name

SUMMARY_SCHEMA = "step string, name string, value bigint, status string"
STAGED_NAMES = {"crashes": "stg_crashes", "people": "stg_people"}


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def archive_root(self) -> str:
        return f"{self.root}/archive"

    def raw_path(self, dataset: Dataset) -> str:
        return f"{self.root}/raw/{dataset.raw_table}"

    def staged_path(self, dataset: Dataset) -> str:
        return f"{self.root}/staged/{STAGED_NAMES[dataset.dataset_name]}"


def _typed_columns(staged: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in staged.schema.fields] + [("crash_year", "int")]


def bootstrap(spark: SparkSession, feed: DataFrame, datasets: dict[str, Dataset], lake: Lake,
              before) -> dict[str, str]:
    """Load the bulk runs and the daily runs dated before ``before`` into an empty lake."""
    tables = {}
    earlier = feed.where((F.col("run_mode") == "bulk") | (F.col("run_date") < F.lit(before).cast("date")))
    for name, ds in datasets.items():
        table = unique_name(ds.raw_table)
        ingest_run(spark, earlier, ds, None, lake.archive_root, table, lake.raw_path(ds))
        # The staged table is refreshed from the archive just written, so no page is parsed twice.
        archived = read_archive(spark, f"{lake.archive_root}/{ds.archive_prefix}", RAW_COLUMNS_BY_DATASET[name])
        replay_loads(spark, stage_loads(archived, ds), KEY_BY_DATASET[name], lake.staged_path(ds))
        tables[name] = table
    return tables


def run_day(spark: SparkSession, feed: DataFrame, datasets: dict[str, Dataset], lake: Lake,
            raw_tables: dict[str, str], run_date) -> DataFrame:
    """One day's cycle over a bootstrapped lake; returns one summary row per step."""
    summary = []
    staged_tables = {}
    for name, ds in datasets.items():
        ingest_run(spark, feed, ds, "daily", lake.archive_root, raw_tables[name], lake.raw_path(ds),
                   run_dates=[run_date])
        batch = read_archive(spark, f"{lake.archive_root}/{ds.archive_prefix}",
                             RAW_COLUMNS_BY_DATASET[name], "daily", [run_date])
        summary.append(("ingest", name, batch.count(), "done"))
        stage = stage_crashes if name == "crashes" else stage_people
        staged_batch = stage(batch).withColumn(BATCH, F.lit(0).cast("long"))
        result = refresh_staged(spark, staged_batch, KEY_BY_DATASET[name], lake.staged_path(ds),
                                _typed_columns(stage(batch)), target_exists=True)
        staged = spark.read.parquet(lake.staged_path(ds))
        staged_tables[STAGED_NAMES[name]] = staged
        summary.append(("refresh", STAGED_NAMES[name], len(result.touched_years), "done"))
    checks = quality.run_assertions(spark, staged_tables).collect()
    for r in checks:
        summary.append(("check", f"{r.model}.{r.column_name}.{r.test}", r.failures, r.status))
    views = reports.publish_report_views(spark, staged_tables["stg_crashes"], staged_tables["stg_people"],
                                         prefix=unique_name("day") + "_")
    for view in views:
        name = view.split("_", 2)[-1]
        path = f"{lake.archive_root}/_reports/{run_date}/{name}"
        spark.table(view).write.mode("overwrite").parquet(path)
        summary.append(("report", name, spark.read.parquet(path).count(), "done"))
        spark.catalog.dropTempView(view)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
