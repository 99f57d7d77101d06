"""Lenient and strict casts from raw API text to typed staging columns.

Lenient casts turn unparseable text into NULL. Strict casts fail the job on the
first non-NULL value that does not parse, through ``raise_error`` evaluated on
the executors, so no row has to reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted timestamp shape: a date, optionally followed by 'T' or a space
# and hh:mm, then optionally :ss and a fraction of up to microseconds.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"

# Numeric text, or nan. Spark's own cast would also read Java literals such as 30d or 0x1p3.
NUMBER_PATTERN = r"(?i)^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan)\s*\z"


def _strict(raw: Column, parsed: Column, what: str) -> Column:
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw)),
    ).otherwise(parsed)


def to_timestamp_ntz(raw: Column, strict: bool = False) -> Column:
    """Parse ISO date text into a timestamp without zone.

    Other shapes, such as 'MM/DD/YYYY hh:mm' or 'UNKNOWN', give NULL. Spark's
    own cast would also accept a bare year or a zone suffix, so the shape is
    checked first.
    """
    parsed = F.when(raw.rlike(ISO_TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))
    return _strict(raw, parsed, "timestamp") if strict else parsed


def to_decimal(raw: Column, strict: bool = False) -> Column:
    """Exact decimal(38,9) value of numeric text; 'nan' and other text give NULL."""
    parsed = raw.try_cast("decimal(38,9)")
    return _strict(raw, parsed, "decimal") if strict else parsed


def to_double(raw: Column, strict: bool = False) -> Column:
    """Double value of numeric text; 'nan' gives NaN, other or empty text NULL."""
    parsed = F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))
    return _strict(raw, parsed, "double") if strict else parsed
