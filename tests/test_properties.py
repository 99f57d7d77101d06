"""Column functions against plain-Python statements of the same rules, on random inputs."""

import datetime as dt
import decimal
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.functions import age_group, day_time, round_half_away, to_decimal, to_double, to_timestamp_ntz

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def expected_day_time(h):
    if h is None:
        return None
    for label, bound in [("midnight", 4), ("early morning", 9), ("morning", 12), ("afternoon", 15),
                         ("evening", 19), ("night", 24)]:
        if h < bound:
            return label
    return None


def expected_age_group(a):
    if a is None or math.isnan(a) or a < 0:
        return None
    for label, bound in [("child", 13), ("teen", 20), ("young adult", 40), ("old adult", 65)]:
        if a < bound:
            return label
    return "eldery"


ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$")


def expected_timestamp(text):
    if text is None or not ISO.match(text):
        return None
    date, _, rest = text.replace("T", " ").partition(" ")
    try:
        y, m, d = map(int, date.split("-"))
        if not rest:
            return dt.datetime(y, m, d)
        hms, _, frac = rest.partition(".")
        parts = list(map(int, hms.split(":"))) + [0]
        micros = int((frac + "000000")[:6]) if frac else 0
        return dt.datetime(y, m, d, parts[0], parts[1], parts[2], micros)
    except ValueError:
        return None


hours = st.one_of(st.none(), st.integers(-5, 30).map(str), st.sampled_from(["16.0", "nan", "", "x", " 7"]))
ages = st.one_of(st.none(), st.floats(-10, 130), st.just(float("nan")))
dates = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, h, mi, s, sep, tail: f"{y:04d}-{m:02d}-{d:02d}" + (
        "" if tail == 0 else f"{sep}{h:02d}:{mi:02d}" + ("" if tail == 1 else f":{s:02d}" + ("" if tail == 2 else ".123"))),
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.integers(0, 61), st.sampled_from(["T", " "]), st.integers(0, 3)),
    st.sampled_from(["UNKNOWN", "05/10/2020 11:41", "2020", "2020-05-10Z", ""]),
)


@SETTINGS
@given(st.lists(hours, min_size=1, max_size=40))
def test_day_time_matches_rule(spark, values):
    got = [r.d for r in spark.createDataFrame([(v,) for v in values], "x string")
           .select(day_time(to_decimal(F.col("x"))).alias("d")).collect()]
    parsed = []
    for v in values:
        try:
            parsed.append(None if v is None else decimal.Decimal(v.strip()))
        except decimal.InvalidOperation:
            parsed.append(None)
    parsed = [None if p is not None and not p.is_finite() else p for p in parsed]
    assert got == [expected_day_time(p) for p in parsed]


@SETTINGS
@given(st.lists(ages, min_size=1, max_size=40))
def test_age_group_matches_rule(spark, values):
    got = [r.g for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(age_group(F.col("x")).alias("g")).collect()]
    assert got == [expected_age_group(v) for v in values]


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_timestamp_parse_matches_rule(spark, values):
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "x string")
           .select(to_timestamp_ntz(F.col("x")).alias("t")).collect()]
    assert got == [expected_timestamp(v) for v in values]


@SETTINGS
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40))
def test_half_away_rounding_matches_rule(spark, values):
    got = [r.r for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(round_half_away(F.col("x")).alias("r")).collect()]
    want = []
    for v in values:
        scaled = decimal.Decimal(repr(v * 100.0)).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
        want.append(float(scaled) / 100.0)
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["nan", "NaN", "", "1e3", "2.0", "-3", "abc", "4.5x"])),
                min_size=1, max_size=20))
def test_double_cast_keeps_nan_and_nulls_text(spark, values):
    got = [r.v for r in spark.createDataFrame([(v,) for v in values], "x string")
           .select(to_double(F.col("x")).alias("v")).collect()]
    for v, g in zip(values, got):
        if v is None or v in ("", "abc", "4.5x"):
            assert g is None
        elif v.lower() == "nan":
            assert math.isnan(g)
        else:
            assert g == float(v)


keys = st.one_of(st.none(), st.sampled_from(["hot", "k1", "k2", "k3"]))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 5)), min_size=1, max_size=60),
       st.lists(st.tuples(keys, st.integers(0, 5)), min_size=0, max_size=10),
       st.sampled_from(["inner", "left", "left_anti", "left_semi"]), st.integers(2, 6))
def test_salted_join_equals_plain_join(spark, big_rows, small_rows, how, partitions):
    from crashlens.operators.skew import skew_safe_join
    big = spark.createDataFrame(big_rows, "key string, b int")
    small = spark.createDataFrame(small_rows, "key string, s int")
    got = sorted(map(tuple, skew_safe_join(big, small, "key", how, partitions, min_hot_rows=1).collect()), key=repr)
    assert got == sorted(map(tuple, big.join(small, "key", how).collect()), key=repr)
