"""Row filters used by the reports, with their NULL behavior spelled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Primary causes that say nothing about the crash; reports leave them out.
UNKNOWN_CAUSES = ["UNABLE TO DETERMINE", "NOT APPLICABLE"]


def is_driver(person_type: Column) -> Column:
    """Exactly 'DRIVER' (case-sensitive); NULL is not a driver."""
    return person_type == "DRIVER"


def known_cause(cause: Column) -> Column:
    """Cause present and not one of the unknown causes; NULL is dropped too."""
    return cause.isNotNull() & ~cause.isin(UNKNOWN_CAUSES)


def recorded_sex(sex: Column) -> Column:
    """Sex present and not exactly 'X'; NULL is dropped, as SQL's != would."""
    return sex.isNotNull() & (sex != "X")


def real_number(x: Column) -> Column:
    """Neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def drivers(people: DataFrame) -> DataFrame:
    return people.where(is_driver(F.col("person_type")))


def without_sex_x(people: DataFrame) -> DataFrame:
    return people.where(recorded_sex(F.col("sex")))


def with_known_cause(crashes: DataFrame) -> DataFrame:
    return crashes.where(known_cause(F.col("prim_contributory_cause")))


def with_real_incapacitating(crashes: DataFrame) -> DataFrame:
    return crashes.where(real_number(F.col("injuries_incapacitating")))


def after_mark(df: DataFrame, mark, column: str = "crash_date") -> DataFrame:
    """Rows strictly newer than ``mark``; with no mark (None) every row stays.

    Rows equal to the mark and rows with a NULL date are dropped once a mark
    exists.
    """
    if mark is None:
        return df
    if isinstance(mark, Column):
        return df.where(mark.isNull() | (F.col(column) > mark))
    return df.where(F.col(column) > timestamp_ntz_literal(mark))


def timestamp_ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python datetime, independent of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
