"""Column functions: labels, casts, rounding and run-date helpers.

Every function maps Columns to a Column built from Spark's own expressions, so
they stay inside whole-stage code generation.
"""

from crashlens.functions.casts import to_decimal, to_double, to_timestamp_ntz
from crashlens.functions.labels import age_group, day_time, yes_no_flag
from crashlens.functions.numeric import percentage, round_half_away
from crashlens.functions.sql import register_sql_functions

__all__ = [
    "age_group", "day_time", "percentage",
    "register_sql_functions", "round_half_away", "to_decimal",
    "to_double", "to_timestamp_ntz", "yes_no_flag",
]
