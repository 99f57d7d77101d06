"""Ingest runs called one after the other on one lake."""

import os

from conftest import data_dir
from pyspark.sql import functions as F

from crashlens.plans.ingest import extract_records, ingest_run
from crashlens.settings import load_datasets, unique_name
from crashlens.sources.tables import TableSource


def test_days_ingested_one_by_one_are_appended_once(spark, scratch):
    source = TableSource(spark, data_dir("sf0.001"))
    dataset = load_datasets(source.read("datasets"))["crashes"]
    feed = source.read("feed_pages").where(F.col("dataset_key") == dataset.dataset_key)
    days = [r.run_date for r in feed.where("run_mode = 'daily'").select("run_date").distinct().orderBy("run_date").limit(2).collect()]
    table, raw = unique_name("raw_days"), os.path.join(scratch, "raw")
    for day in days:
        ingest_run(spark, feed.where(F.col("run_date") == F.lit(day)), dataset, "daily", scratch, table, raw)
    assert spark.read.parquet(raw).count() == extract_records(feed, dataset, "daily", days).count()


def test_a_run_without_pages_changes_nothing(spark, scratch):
    source = TableSource(spark, data_dir("sf0.001"))
    dataset = load_datasets(source.read("datasets"))["crashes"]
    ingest_run(spark, source.read("feed_pages").where("false"), dataset, "daily", scratch, unique_name("raw_none"), os.path.join(scratch, "raw"))
    assert not os.path.exists(os.path.join(scratch, "raw"))
