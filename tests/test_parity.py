"""Every job against its reference SQL, run on DuckDB over the same tables."""

import duckdb
import pytest

from conftest import data_dir
from crashlens import jobs
from crashlens.sql import exact_counterparts, reference_sql
from crashlens.testing import multiset_diff, normalize_rows

ORDERED = {
    "severity_by_cause", "severity_by_cause_for_year", "cause_by_driver_sex", "drivers_by_sex",
    "daytime_share_by_month", "weather_influence", "busiest_crashes_top10", "weather_influence_by_day", "crash_hotspots",
}
SORT_KEYS = {"sort_ascending": [1, 0], "sort_descending": [1, 0]}


def duck(scale: str):
    con = duckdb.connect()
    for t in ["crashes_data", "people_data", "feed_pages", "datasets", "api_responses", "report_pages"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, con, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    got = df.collect()
    rel = con.sql(reference_sql()[name])
    want = rel.fetchall()
    assert list(df.columns) == list(rel.columns)
    only_spark, only_sql = multiset_diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
    if name in ORDERED:
        assert normalize_rows(got) == normalize_rows(want)
    if name in SORT_KEYS:
        idx = SORT_KEYS[name]
        key = lambda rows: [tuple(r[i] for i in idx) for r in normalize_rows(rows)]
        assert key(got) == key(want)


def test_distinct_crashes_of_any_period_within_five_percent(spark, con):
    got = {(r[0], r[1]): r[2] for r in jobs.distinct_crashes_any_period(spark, data_dir("sf0.01")).collect()}
    want = {(r[0], r[1]): r[2] for r in con.sql(exact_counterparts()["distinct_crashes_any_period"]).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[period] - exact) <= 0.05 * exact for period, exact in want.items())
