import pytest
from pyspark.sql import functions as F

from crashlens.functions.labels import DAY_TIME_LABELS
from crashlens.operators import quality
from crashlens.operators.staging import stage_crashes, stage_people
from handmade import CRASHES, raw_crashes, raw_people


def test_not_null_finds_missing_keys(spark):
    rows = CRASHES + [dict(CRASHES[0], crash_record_id=None), dict(CRASHES[1], crash_record_id=None)]
    staged = stage_crashes(raw_crashes(spark, rows))
    assert quality.null_key_rows(staged, "crash_record_id").count() == 2


def test_unique_ignores_null_keys(spark):
    rows = CRASHES + [dict(CRASHES[0], crash_record_id=None)] * 2 + [CRASHES[0]]
    staged = stage_crashes(raw_crashes(spark, rows))
    assert [tuple(r) for r in quality.duplicate_keys(staged, "crash_record_id").collect()] == [("c1", 2)]


def test_accepted_values_reports_unknown_labels(spark):
    staged = stage_crashes(raw_crashes(spark)).withColumn(
        "day_time", F.when(F.col("crash_record_id") == "c1", F.lit("dusk")).otherwise(F.col("day_time")))
    got = [tuple(r) for r in quality.unaccepted_values(staged, "day_time", DAY_TIME_LABELS).collect()]
    assert got == [("dusk", 1)]


def test_every_assertion_runs_and_only_errors_fail(spark):
    crashes = stage_crashes(raw_crashes(spark, CRASHES + [CRASHES[0]])).withColumn(
        "day_time", F.when(F.col("crash_record_id") == "c2", F.lit("dusk")).otherwise(F.col("day_time")))
    people = stage_people(raw_people(spark))
    report = quality.run_assertions(spark, {"stg_crashes": crashes, "stg_people": people})
    status = {(r.model, r.column_name, r.test): (r.failures, r.status) for r in report.collect()}
    assert status[("stg_crashes", "day_time", "accepted_values")] == (1, "warn")
    assert status[("stg_crashes", "crash_record_id", "unique")] == (1, "fail")
    assert status[("stg_people", "person_id", "not_null")] == (0, "pass")
    with pytest.raises(quality.AssertionsFailed):
        quality.raise_for_failures(report)


def test_warnings_alone_do_not_fail(spark):
    crashes = stage_crashes(raw_crashes(spark)).withColumn("day_time", F.lit("dusk"))
    report = quality.run_assertions(spark, {"stg_crashes": crashes, "stg_people": stage_people(raw_people(spark))})
    quality.raise_for_failures(report)


def test_staging_test_run_reports_then_signals(spark):
    from conftest import data_dir
    from crashlens import jobs
    report = jobs.staging_test_run(spark, data_dir("odd"))
    failed = [r for r in report.collect() if r.status == "fail"]
    assert len(report.collect()) == 5
    if failed:
        with pytest.raises(quality.AssertionsFailed):
            jobs.staging_test_run(spark, data_dir("odd"), raise_on_error=True)


def test_each_column_has_its_own_accepted_values(spark):
    df = spark.createDataFrame([("Y", "m"), ("Y", "M"), (None, "m"), ("", None), ("M", "Y")], "flag string, sex string")
    got = quality.unaccepted_values_by_column(df, {"flag": ["Y", "N"], "sex": ["M", "F"]}).collect()
    assert {tuple(r) for r in got} == {("flag", "", 1), ("flag", "M", 1), ("sex", "m", 2), ("sex", "Y", 1)}
