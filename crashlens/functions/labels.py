"""Label functions for the staged tables: time of day, age group, yes/no flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day labels and the hour each one ends before, earliest first.
DAY_TIME_BOUNDS = [
    ("midnight", 4), ("early morning", 9), ("morning", 12),
    ("afternoon", 15), ("evening", 19), ("night", 24),
]
DAY_TIME_LABELS = [label for label, _ in DAY_TIME_BOUNDS]

# Age-group labels and the age each one ends before; the last is open-ended.
# The spelling "eldery" is part of the published report columns.
AGE_GROUP_BOUNDS = [
    ("child", 13), ("teen", 20), ("young adult", 40), ("old adult", 65), ("eldery", None),
]
AGE_GROUP_LABELS = [label for label, _ in AGE_GROUP_BOUNDS]


def day_time(hour: Column) -> Column:
    """Label an hour with its time of day.

    Hours below 4 are 'midnight' (negative hours too); 24 or more, and NULL,
    give NULL.
    """
    expr = None
    for label, bound in DAY_TIME_BOUNDS:
        cond = hour < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_group(age: Column) -> Column:
    """Place a double age into its age group.

    NULL, NaN and negative ages give NULL. NaN needs its own guard, since Spark
    orders NaN above every number and would otherwise label it 'eldery'.
    """
    expr = F.when(age.isNull() | F.isnan(age) | (age < 0), F.lit(None).cast("string"))
    for label, bound in AGE_GROUP_BOUNDS:
        expr = expr.when(age < F.lit(bound), label) if bound is not None else expr.otherwise(label)
    return expr


def yes_no_flag(text: Column) -> Column:
    """Three-valued boolean: exactly 'Y' is true, exactly 'N' false, all else NULL."""
    return F.when(text == "Y", F.lit(True)).when(text == "N", F.lit(False))
