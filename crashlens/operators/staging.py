"""Staging: type and label raw rows, one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.casts import to_decimal, to_double, to_timestamp_ntz
from crashlens.functions.labels import age_group, day_time, yes_no_flag
from crashlens.schemas import CRASH_STAGED_TYPES, PEOPLE_STAGED_TYPES

_CASTS = {"timestamp": to_timestamp_ntz, "decimal": to_decimal, "double": to_double}


def _typed(name: str, kind: str, strict: bool):
    if kind in _CASTS:
        return _CASTS[kind](F.col(name), strict).alias(name)
    if kind == "boolean":
        return yes_no_flag(F.col(name)).alias(name)
    return F.col(name)


def stage_crashes(raw: DataFrame, strict: bool = False, carry=()) -> DataFrame:
    """Typed crash rows with the time-of-day label; drops no rows.

    Dates become timestamps without zone, speed limit, unit count, hour,
    weekday and month exact decimals, injury counts doubles (the text 'nan'
    stays NaN). Unparseable values are NULL, or fail the job when ``strict``.
    Columns named in ``carry`` pass through after the staged columns.
    """
    cols = [_typed(name, kind, strict) for name, kind in CRASH_STAGED_TYPES]
    staged = raw.select(*cols, *carry)
    return _label_last(staged, "day_time", day_time(F.col("crash_hour")), carry)


def stage_people(raw: DataFrame, strict: bool = False, carry=()) -> DataFrame:
    """Typed person rows with the phone flag as boolean and the age group; drops no rows.

    Columns named in ``carry`` pass through after the staged columns.
    """
    cols = [_typed(name, kind, strict) for name, kind in PEOPLE_STAGED_TYPES]
    staged = raw.select(*cols, *carry)
    return _label_last(staged, "age_group", age_group(F.col("age")), carry)


def _label_last(staged: DataFrame, name: str, label, carry) -> DataFrame:
    """Add the label after the typed columns and before any carried columns."""
    typed = [c for c in staged.columns if c not in carry]
    return staged.select(*typed, label.alias(name), *carry)


def drop_fields(df: DataFrame, names) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored, never an error."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text under its own name; NULL stays NULL.

    Spark's cast gives decimal digits for integers, 'YYYY-MM-DD' for dates and
    'YYYY-MM-DD hh:mm:ss' for whole-second timestamps.
    """
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def with_crash_year(df: DataFrame, date_column: str = "crash_date") -> DataFrame:
    """Add crash_year, the year of the date column (NULL for a NULL date)."""
    return df.withColumn("crash_year", F.year(F.col(date_column)).cast("int"))
