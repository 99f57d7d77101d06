"""Round trips through the writers: appends, the dated archive, year partitions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from crashlens.operators.staging import stage_crashes, with_crash_year
from crashlens.settings import unique_name
from crashlens.sinks.tables import (
    append_to_table, overwrite_touched_partitions, write_dated_archive, write_year_partitioned,
)
from handmade import raw_crashes


def test_append_twice_doubles_rows(spark, scratch):
    table = unique_name("crashes_data")
    for _ in range(2):
        append_to_table(raw_crashes(spark), table, f"{scratch}/raw")
    assert spark.table(table).count() == 16


def test_archive_rerun_replaces_its_day(spark, scratch):
    batch = raw_crashes(spark).withColumn("run_mode", F.lit("bulk")).withColumn("run_date", F.lit(dt.date(2023, 2, 4)))
    path = f"{scratch}/crashes_raw_data"
    write_dated_archive(batch, path)
    write_dated_archive(batch, path)
    other = batch.withColumn("run_date", F.lit(dt.date(2023, 2, 5)))
    write_dated_archive(other, path)
    back = spark.read.parquet(path)
    assert back.count() == 16
    assert back.where("ingest_day = 4").count() == 8
    day_dir = f"{path}/run_mode=bulk/ingest_year=2023/ingest_month=2/ingest_day=4"
    assert any(name.endswith(".gz.parquet") for name in os.listdir(day_dir))


def test_year_partitions_include_null_year(spark, scratch):
    from handmade import CRASHES
    undated = dict(CRASHES[0], crash_record_id="c0", crash_date="UNKNOWN")
    staged = with_crash_year(stage_crashes(raw_crashes(spark, CRASHES + [undated])))
    path = f"{scratch}/stg"
    write_year_partitioned(staged, path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("crash_year="))
    assert parts == ["crash_year=2022", "crash_year=2023", "crash_year=__HIVE_DEFAULT_PARTITION__"]
    assert spark.read.parquet(path).count() == 9


def test_insert_overwrite_replaces_only_touched_years(spark, scratch):
    staged = with_crash_year(stage_crashes(raw_crashes(spark)))
    path = f"{scratch}/stg"
    write_year_partitioned(staged.where(F.col("crash_record_id").isin("c1", "c2", "c3", "c4")), path)
    overwrite_touched_partitions(staged.where(F.col("crash_record_id").isin("c5", "c6", "c7", "c8")), path)
    got = sorted(r[0] for r in spark.read.parquet(path).select("crash_record_id").collect())
    assert got == ["c1", "c2", "c5", "c6", "c7", "c8"]
