"""The six reports on hand-sized tables whose results were worked out by hand."""

import math

import pytest

from crashlens.operators.staging import stage_crashes, stage_people
from crashlens.plans import reports
from handmade import raw_crashes, raw_people


@pytest.fixture
def staged(spark):
    return stage_crashes(raw_crashes(spark)), stage_people(raw_people(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == pytest.approx(b, rel=1e-9) if isinstance(a, float) else a == b


def assert_rows(got, expected):
    assert len(got) == len(expected), got
    for g, e in zip(got, expected):
        assert all(approx(x, y) for x, y in zip(g, e)), (g, e)


def test_severity_by_cause(staged):
    crashes, _ = staged
    assert_rows(rows(reports.severity_by_cause(crashes)), [
        ("NOT APPLICABLE", 100.0), ("WEATHER", 33.33), ("SPEEDING", 25.0),
        ("UNABLE TO DETERMINE", 0.0), (None, None)])


def test_cause_by_driver_age(staged):
    got = sorted(rows(reports.cause_by_driver_age(*staged)))
    assert_rows(got, [("SPEEDING", 0.0, 0.0, 0.0, 25.0, 25.0), ("WEATHER", 25.0, 25.0, 25.0, 0.0, 0.0)])


def test_cause_by_driver_sex(staged):
    assert_rows(rows(reports.cause_by_driver_sex(*staged)), [
        ("WEATHER", 200 / 3, 100 / 3), ("SPEEDING", 0.0, 100.0)])


def test_drivers_by_sex(staged):
    _, people = staged
    assert_rows(rows(reports.drivers_by_sex(people)), [(None, 0.0), ("X", 10.0), ("F", 30.0), ("M", 50.0)])


def test_daytime_share_by_month(staged):
    crashes, _ = staged
    got = [(float(r[0]),) + tuple(r[1:]) for r in rows(reports.daytime_share_by_month(crashes))]
    assert_rows(got, [(1.0, 25.0, 25.0, 25.0, 25.0, 0.0, 0.0), (2.0, 0.0, 0.0, 0.0, 0.0, 25.0, 50.0)])


def test_weather_influence(staged):
    crashes, _ = staged
    assert_rows(rows(reports.weather_influence(crashes)), [("SNOW", 100.0), ("RAIN", 25.0)])


def test_null_month_keeps_null_ratios(spark):
    from handmade import CRASHES
    extra = dict(CRASHES[0], crash_record_id="c9", crash_month=None)
    crashes = stage_crashes(raw_crashes(spark, CRASHES + [extra]))
    first = reports.daytime_share_by_month(crashes).collect()[0]
    assert first.crash_month is None and all(v is None for v in tuple(first)[1:])


def test_nan_total_makes_ratio_nan_and_sorts_after_numbers(spark):
    from handmade import CRASHES
    odd = dict(CRASHES[0], crash_record_id="c10", prim_contributory_cause="ICE", injuries_total="nan",
               injuries_incapacitating="1")
    got = rows(reports.severity_by_cause(stage_crashes(raw_crashes(spark, CRASHES + [odd]))))
    assert got[-2][0] == "ICE" and math.isnan(got[-2][1]) and got[-1] == (None, None)


def test_repeated_rows_multiply_pairs(spark):
    from handmade import CRASHES, PEOPLE
    crashes = stage_crashes(raw_crashes(spark, CRASHES + [CRASHES[0]]))
    people = stage_people(raw_people(spark, PEOPLE + [PEOPLE[0]]))
    got = dict((r[0], r[1:]) for r in rows(reports.cause_by_driver_age(crashes, people)))
    # c1 twice and p1 twice: (p1, c1) counts 4 times, (p2, c1) twice, c2's two drivers once.
    assert got["WEATHER"][0] == pytest.approx(4 / 8 * 100)


def test_views_follow_appends_and_rebuilds(spark, scratch):
    path = f"{scratch}/crashes"

    def write(causes, mode):
        rows = [(c, 1.0, 2.0) for c in causes]
        columns = "prim_contributory_cause string, injuries_incapacitating double, injuries_total double"
        spark.createDataFrame(rows, columns).write.mode(mode).parquet(path)

    def causes():
        return {r[0] for r in spark.table("followed").collect()}

    write(["ICE"], "overwrite")
    reports.severity_by_cause(spark.read.parquet(path)).createOrReplaceTempView("followed")
    assert causes() == {"ICE"}
    write(["SPEED"], "append")
    reports.refresh_views(spark, ["followed"])
    assert causes() == {"ICE", "SPEED"}
    write(["ANIMAL"], "overwrite")
    reports.refresh_views(spark, ["followed"])
    assert causes() == {"ANIMAL"}


def test_published_views_follow_the_writers(spark, scratch):
    from crashlens.operators.staging import with_crash_year
    from crashlens.sinks import overwrite_touched_partitions, write_year_partitioned
    from handmade import CRASHES
    crashes, people = f"{scratch}/crashes", f"{scratch}/people"

    def staged(causes, year):
        rows = [dict(CRASHES[0], prim_contributory_cause=c, crash_date=f"{year}-03-01T08:00:00.000") for c in causes]
        return with_crash_year(stage_crashes(raw_crashes(spark, rows)))

    def causes():
        return {r[0] for r in spark.table("follow_severity_by_cause").collect()}

    write_year_partitioned(staged(["ICE"], 2022), crashes)
    write_year_partitioned(with_crash_year(stage_people(raw_people(spark))), people)
    reports.publish_report_views(spark, spark.read.parquet(crashes), spark.read.parquet(people), "follow_")
    assert causes() == {"ICE"}
    overwrite_touched_partitions(staged(["SPEED"], 2023), crashes)
    assert causes() == {"ICE", "SPEED"}
    write_year_partitioned(staged(["ANIMAL"], 2021), crashes)
    assert causes() == {"ANIMAL"}
