"""Data-quality assertions over staged tables.

Each assertion returns its failing rows and passes when there are none.
``run_assertions`` evaluates a list of them, always all of them, and reports
one row per assertion; ``raise_for_failures`` then signals failure if any
assertion of severity 'error' failed. Assertions of severity 'warn' never
signal failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import DAY_TIME_LABELS


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL (an empty string is not NULL)."""
    return df.where(F.col(key).isNull())


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys occurring in more than one row, with their row count n."""
    return (
        df.where(F.col(key).isNotNull()).groupBy(key)
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    )


def unaccepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row count n."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    )


#: Accepted values of staged columns, by model and column.
ACCEPTED_VALUES = {
    "stg_crashes": {
        "day_time": DAY_TIME_LABELS,
        "hit_and_run_i": ["Y", "N"],
        "dooring_i": ["Y", "N"],
    },
    "stg_people": {
        "sex": ["M", "F", "X"],
        "person_type": ["DRIVER", "PASSENGER", "PEDESTRIAN", "BICYCLE", "NON-MOTOR VEHICLE", "NON-CONTACT VEHICLE"],
    },
}


def unaccepted_values_by_column(df: DataFrame, accepted: dict[str, list[str]]) -> DataFrame:
    """Distinct non-NULL values outside their column's accepted list, with their row count n.

    All columns are checked in one pass; rows whose values are all accepted are not shuffled.
    """
    outside = [F.when(~F.col(c).isin(list(values)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
               for c, values in accepted.items()]
    found = df.select(F.explode(F.array_compact(F.array(*outside))).alias("found"))
    return found.groupBy("found.column_name", "found.value").agg(F.count(F.lit(1)).alias("n"))


@dataclass(frozen=True)
class Assertion:
    model: str
    column_name: str
    test: str
    severity: str = "error"
    accepted: tuple[str, ...] = ()

    def failures(self, df: DataFrame) -> int:
        if self.test == "not_null":
            return null_key_rows(df, self.column_name).count()
        if self.test == "unique":
            return duplicate_keys(df, self.column_name).count()
        if self.test == "accepted_values":
            return unaccepted_values(df, self.column_name, list(self.accepted)).count()
        raise ValueError(f"unknown assertion {self.test}")


# The assertions declared on the staged tables.
STAGING_ASSERTIONS = [
    Assertion("stg_crashes", "day_time", "accepted_values", "warn", tuple(DAY_TIME_LABELS)),
    Assertion("stg_crashes", "crash_record_id", "not_null"),
    Assertion("stg_crashes", "crash_record_id", "unique"),
    Assertion("stg_people", "person_id", "not_null"),
    Assertion("stg_people", "person_id", "unique"),
]

REPORT_SCHEMA = ("model string, column_name string, test string, severity string, "
                 "failures bigint, status string")


class AssertionsFailed(RuntimeError):
    """Raised after reporting, when an assertion of severity 'error' failed."""


def run_assertions(spark: SparkSession, tables: dict[str, DataFrame],
                   assertions=STAGING_ASSERTIONS) -> DataFrame:
    """Evaluate every assertion and return one row per assertion with its status.

    Each assertion is one aggregation job whose result is a single count, so
    only counts reach the driver.
    """
    rows = []
    for a in assertions:
        n = a.failures(tables[a.model])
        status = "pass" if n == 0 else ("warn" if a.severity == "warn" else "fail")
        rows.append((a.model, a.column_name, a.test, a.severity, n, status))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def raise_for_failures(report: DataFrame) -> None:
    failed = [r for r in report.collect() if r.status == "fail"]
    if failed:
        names = ", ".join(f"{r.model}.{r.column_name} {r.test} ({r.failures})" for r in failed)
        raise AssertionsFailed(f"assertions failed: {names}")
