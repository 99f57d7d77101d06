import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from crashlens.functions import casts
from crashlens.functions import (
    age_group, day_time, percentage,
    register_sql_functions, round_half_away, to_decimal, to_double, to_timestamp_ntz, yes_no_flag,
)


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_day_time_bounds(spark):
    hours = ["-1", "3", "4", "8", "9", "11", "12", "14", "15", "18", "19", "23", "24", None, "16.0", "nan"]
    df = one_column(spark, hours, "string").select(day_time(to_decimal(F.col("x"))).alias("d"))
    assert [r.d for r in df.collect()] == [
        "midnight", "midnight", "early morning", "early morning", "morning", "morning",
        "afternoon", "afternoon", "evening", "evening", "night", "night", None, None, "evening", None]


def test_age_group_bounds_and_nan(spark):
    ages = [None, float("nan"), -1.0, 0.0, 12.0, 13.0, 19.0, 20.0, 39.0, 40.0, 64.0, 65.0, 110.0]
    df = one_column(spark, ages, "double").select(age_group(F.col("x")).alias("g"))
    assert [r.g for r in df.collect()] == [
        None, None, None, "child", "child", "teen", "teen", "young adult", "young adult",
        "old adult", "old adult", "eldery", "eldery"]


def test_yes_no_flag_is_exact(spark):
    df = one_column(spark, ["Y", "N", "y", "", None, "YES"], "string").select(yes_no_flag(F.col("x")).alias("f"))
    assert [r.f for r in df.collect()] == [True, False, None, None, None, None]


def test_timestamp_shapes(spark):
    texts = ["2020-05-10T11:41:00.000", "2020-05-10 11:41", "2020-05-10", "2020-05-10T11:41:07",
             "05/10/2020 11:41", "UNKNOWN", "2020", "2023-02-30", None]
    got = [r.t for r in one_column(spark, texts, "string").select(to_timestamp_ntz(F.col("x")).alias("t")).collect()]
    assert got == [dt.datetime(2020, 5, 10, 11, 41), dt.datetime(2020, 5, 10, 11, 41), dt.datetime(2020, 5, 10),
                   dt.datetime(2020, 5, 10, 11, 41, 7), None, None, None, None, None]


def test_numeric_casts(spark):
    df = one_column(spark, ["30", "2.0", "nan", "", "abc", None], "string").select(
        to_decimal(F.col("x")).alias("d"), to_double(F.col("x")).alias("f"))
    rows = df.collect()
    assert [None if r.d is None else float(r.d) for r in rows] == [30.0, 2.0, None, None, None, None]
    assert rows[0].f == 30.0 and rows[1].f == 2.0 and math.isnan(rows[2].f)
    assert [r.f for r in rows[3:]] == [None, None, None]


@pytest.mark.parametrize("cast", [to_timestamp_ntz, to_decimal, to_double])
def test_strict_casts_fail_on_bad_text(spark, cast):
    df = one_column(spark, ["12", "not a value"], "string").select(cast(F.col("x"), strict=True).alias("v"))
    with pytest.raises(Exception, match="unparseable"):
        df.collect()


def test_strict_casts_accept_null(spark):
    df = one_column(spark, [None], "string").select(to_double(F.col("x"), strict=True).alias("v"))
    assert df.collect()[0].v is None


def test_percentage_divides_first_and_guards_zero(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 0.0), (None, 2.0), (float("nan"), 2.0)], "a double, b double")
    got = [r.p for r in df.select(percentage(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got[0] == 1.0 / 3.0 * 100 and got[1] is None and got[2] is None and math.isnan(got[3])


def test_round_half_away_from_zero(spark):
    df = one_column(spark, [0.125, -0.125, 2.5, 33.333333, None, float("nan")], "double")
    got = [r.r for r in df.select(round_half_away(F.col("x")).alias("r")).collect()]
    assert got[:5] == [0.13, -0.13, 2.5, 33.33, None] and math.isnan(got[5])


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    rows = spark.sql(
        "SELECT day_time(CAST(3 AS DECIMAL(38,9))) AS d, day_time(CAST(24 AS DECIMAL(38,9))) AS d2, "
        "age_group(CAST('nan' AS DOUBLE)) AS g1, age_group(64.0D) AS g2, cellphone('y') AS c1, cellphone('Y') AS c2"
    ).collect()[0]
    assert (rows.d, rows.d2, rows.g1, rows.g2, rows.c1, rows.c2) == ("midnight", None, None, "old adult", None, True)


def test_sql_functions_stay_out_of_python(spark):
    register_sql_functions(spark)
    plan = spark.sql("SELECT age_group(CAST(id AS DOUBLE)) FROM range(3)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_only_plain_numbers_and_whole_dates_parse(spark):
    # Texts that Java or a lax pattern would accept; made up for the test.
    df = spark.createDataFrame([("30d", "2024-01-02\n"), ("0x1p3", "2024-01-02"), ("inf", None), ("nan", None), (" -1.5e1 ", None)], "n string, t string")
    rows = df.select(casts.to_double(F.col("n")).alias("n"), casts.to_timestamp_ntz(F.col("t")).alias("t")).collect()
    assert [r.n for r in rows[:3]] == [None] * 3 and rows[3].n != rows[3].n and rows[4].n == -15
    assert rows[0].t is None and rows[1].t is not None


def test_grid_cells_are_exact(spark):
    from crashlens.plans.hotspots import grid_cell

    texts = {"41.87": 4187, "-87.62": -8762, "-90.005": -9001, "-0.001": -1, "+3": 300, "-3.10": -310, "0.29": 29,
             "-5.5": -550, "41.": None, "1e2": None, " 4": None, "4\n": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.cell for r in df.select("t", grid_cell(df.t).alias("cell")).collect()} == texts
