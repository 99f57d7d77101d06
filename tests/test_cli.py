from crashlens.__main__ import job_names, main
from conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "severity_by_cause" in listed and "refresh_stg_crashes" in listed and listed == job_names()


def test_runs_a_job_to_parquet(spark, scratch):
    assert main(["drivers_by_sex", data_dir("sf0.001"), "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["sex", "percentage"]


def test_explains_a_job(capsys):
    assert main(["severity_by_cause", data_dir("sf0.001"), "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out


def test_staged_views_answer_sql(spark):
    from crashlens.sources.tables import TableSource
    TableSource(spark, data_dir("sf0.001")).register_staged_views()
    rows = spark.sql("SELECT count(*) AS n, count(crash_date) AS dated FROM stg_crashes").collect()[0]
    raw = spark.sql("SELECT count(*) AS n FROM crashes_data").collect()[0]
    assert rows.n == raw.n and rows.dated <= rows.n
