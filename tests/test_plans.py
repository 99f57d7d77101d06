"""Physical plan shape: scans, pushdown, pre-aggregation, no Python in the plans."""

from crashlens import jobs
from conftest import data_dir

SF = data_dir("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_scan_each_input_once_and_run_no_python(spark):
    for name, scans in [("severity_by_cause", 1), ("daytime_share_by_month", 1), ("weather_influence", 1),
                        ("cause_by_driver_age", 2), ("cause_by_driver_sex", 2)]:
        text = plan(getattr(jobs, name)(spark, SF))
        assert text.count("FileScan parquet") == scans, name
        assert "Python" not in text, name
        assert ("Join" in text) == (scans == 2), name


def test_people_are_aggregated_per_crash_before_the_join(spark):
    text = plan(jobs.cause_by_driver_age(spark, SF))
    join_at = text.find("Join")
    assert join_at > 0
    # Below the join, each side is a partial+final aggregate keyed by crash_record_id.
    assert text[join_at:].count("HashAggregate") >= 4


def test_filters_reach_the_parquet_scan(spark):
    text = plan(jobs.filter_equals(spark, SF))
    assert "PushedFilters: [IsNotNull(person_type), EqualTo(person_type,DRIVER)]" in text
    text = plan(jobs.source_daily_window(spark, SF))
    assert "GreaterThanOrEqual(crash_date," in text


def test_projection_prunes_columns(spark):
    text = plan(jobs.severity_by_cause(spark, SF))
    read_schema = text[text.find("ReadSchema"):].split("\n")[0]
    assert "prim_contributory_cause" in read_schema and "street_name" not in read_schema


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    text = plan(jobs.dedupe_by_key(spark, SF))
    exchange_at = text.find("Exchange hashpartitioning(crash_record_id")
    partial_at = text.find("WindowGroupLimit", exchange_at)
    assert exchange_at > 0 and partial_at > exchange_at and "Partial" in text[partial_at:partial_at + 200]


def test_one_year_report_reads_one_year_partition(spark):
    text = plan(jobs.severity_by_cause_for_year(spark, SF, 2025))
    assert "PartitionFilters: [isnotnull(crash_year" in text and "(crash_year#" in text and "= 2025)" in text


def test_people_shuffle_once_on_the_join_key(spark):
    import re
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.cause_by_driver_age(spark, SF))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_key = re.findall(r"Exchange hashpartitioning\(crash_record_id#\d+, \d+\)", text)
    assert len(by_key) == 2 and "age_group#" not in "".join(re.findall(r"Exchange hashpartitioning\([^)]*\)", text))
