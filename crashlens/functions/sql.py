"""The label functions, made callable by name from SQL.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), which Spark
inlines into the calling plan as ordinary expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from crashlens.functions.labels import AGE_GROUP_BOUNDS, DAY_TIME_BOUNDS


def _day_time_sql() -> str:
    arms = " ".join(f"WHEN hour < {bound} THEN '{label}'" for label, bound in DAY_TIME_BOUNDS)
    return (
        "CREATE OR REPLACE TEMPORARY FUNCTION day_time(hour DECIMAL(38,9)) "
        f"RETURNS STRING RETURN CASE {arms} END"
    )


def _age_group_sql() -> str:
    arms = []
    for label, bound in AGE_GROUP_BOUNDS:
        arms.append(f"WHEN age < {bound} THEN '{label}'" if bound is not None else f"ELSE '{label}'")
    return (
        "CREATE OR REPLACE TEMPORARY FUNCTION age_group(age DOUBLE) RETURNS STRING RETURN "
        "CASE WHEN age IS NULL OR isnan(age) OR age < 0 THEN CAST(NULL AS STRING) "
        + " ".join(arms) + " END"
    )


def _cellphone_sql() -> str:
    return (
        "CREATE OR REPLACE TEMPORARY FUNCTION cellphone(c STRING) RETURNS BOOLEAN RETURN "
        "CASE WHEN c = 'Y' THEN TRUE WHEN c = 'N' THEN FALSE END"
    )


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register day_time, age_group and cellphone for SQL in this session."""
    for statement in (_day_time_sql(), _age_group_sql(), _cellphone_sql()):
        spark.sql(statement)
    return ["day_time", "age_group", "cellphone"]
