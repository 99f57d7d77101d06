"""The stored version history, the widened raw table and reruns of ingest days. All records are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from crashlens.plans.ingest import ingest_run, read_archive
from crashlens.plans.revisions import LaterRunsOnFile, RevisionHistory
from crashlens.plans.widen import append_runs, widen_raw_table
from crashlens.schemas import CRASH_RAW_COLUMNS, FEED_PAGES_SCHEMA
from crashlens.settings import load_datasets, unique_name
from crashlens.sources.tables import TableSource
from handmade import page_bodies

PLACE = "run_mode string, run_date date, page_offset long, at int"


def day(n):
    return dt.date(2026, 9, n)


def records(spark, rows):
    """(day, key, damage[, place]) as placed crash records."""
    declared = ", ".join(f"{c} string" for c in CRASH_RAW_COLUMNS)
    full = [tuple({"crash_record_id": r[1], "damage": r[2]}.get(c) for c in CRASH_RAW_COLUMNS) + ("daily", day(r[0]), 0, r[3] if len(r) > 3 else 0) for r in rows]
    return spark.createDataFrame(full, f"{declared}, {PLACE}")


def versions(history):
    return sorted((r.crash_record_id, r.version, r.damage, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.read().collect())


ROWS = [(1, "a", "x"), (1, "b", None), (1, None, "z"), (2, "a", "x"), (3, "a", "old", 0), (3, "a", "y", 1), (3, "b", ""), (4, "a", "x"), (4, "c", "n")]
WANT = [("a", 1, "x", 1, 3), ("a", 2, "y", 3, 4), ("a", 3, "x", 4, None), ("b", 1, None, 1, 3), ("b", 2, "", 3, None), ("c", 1, "n", 4, None)]


@pytest.mark.parametrize("parts", [[[1, 2, 3, 4]], [[1], [2], [3], [4]], [[1, 2], [3, 4]]])
def test_runs_added_in_any_portions_give_the_same_history(spark, scratch, parts):
    history = RevisionHistory(spark, os.path.join(scratch, "history"))
    for days in parts:
        history.add(records(spark, [r for r in ROWS if r[0] in days]))
    assert versions(history) == WANT


def test_a_newest_run_added_again_replaces_itself(spark, scratch):
    history = RevisionHistory(spark, os.path.join(scratch, "history"))
    history.add(records(spark, ROWS))
    history.add(records(spark, [r for r in ROWS if r[0] == 4]))
    assert versions(history) == WANT
    history.add(records(spark, [(4, "a", "y")]))  # that run turns out to hold nothing new
    assert versions(history) == [("a", 1, "x", 1, 3), ("a", 2, "y", 3, None), *WANT[3:5]]
    with pytest.raises(LaterRunsOnFile):
        history.add(records(spark, [(2, "a", "q")]))
    history.add(records(spark, []))
    assert len(versions(history)) == 4


def widened(spark, scratch, rows):
    """A raw table of runs 1 and 2 loaded without, and run 3 with, the field ``zone``."""
    declared = "crash_record_id string, damage string, extra_fields map<string,string>, run_mode string, run_date date"
    archive = spark.createDataFrame([(k, d, {"zone": z, "other": "o"} if z else {}, "daily", day(n)) for n, k, d, z in rows], declared)
    table, path = unique_name("raw_wide"), os.path.join(scratch, "raw")
    append_runs(archive.where(F.col("run_date") < F.lit(day(3))), table, path)
    return archive, table, path


def test_widening_fills_older_loads_once_and_later_loads_by_themselves(spark, scratch):
    rows = [(1, "a", "x", None), (1, "a", "x", None), (2, "a", "x", "Y"), (2, "a", "x", "Y"), (2, "a", "x", None), (2, None, None, "N"), (2, "b", None, None), (3, "a", "x", "Y")]
    archive, table, path = widened(spark, scratch, rows)
    want = sorted((k or "", d or "", z or "", n) for n, k, d, z in rows)
    rewritten = widen_raw_table(spark, table, path, archive, ["zone"])
    assert {r.run_date.day for r in rewritten} == {2, 3}
    append_runs(archive.where(F.col("run_date") == F.lit(day(3))), table, path)
    for _ in range(2):
        got = sorted((r.crash_record_id or "", r.damage or "", r.zone or "", r.run_date.day) for r in spark.table(table).collect())
        assert got == want
        widen_raw_table(spark, table, path, archive, ["zone"])


def test_rows_that_the_archive_lacks_stay_when_widening(spark, scratch):
    archive, table, path = widened(spark, scratch, [(2, "a", "x", "Y"), (2, "b", "y", None)])
    widen_raw_table(spark, table, path, archive.where("crash_record_id <> 'b'"), ["zone"])
    assert sorted((r.crash_record_id, r.zone) for r in spark.table(table).collect()) == [("a", "Y"), ("b", None)]


def test_a_rerun_whose_records_are_gone_leaves_and_appends_nothing(spark, scratch):
    dataset = load_datasets(TableSource(spark, data_dir("sf0.001")).read("datasets"))["crashes"]
    crash = {"crash_record_id": "c1", "crash_date": "2026-09-02T03:00:00.000"}

    def feed(*bodies):
        rows = [(i, dataset.dataset_key, "daily", day(2 + i), 0, 10, dt.datetime(2026, 9, 2), 200, body) for i, body in enumerate(bodies)]
        return spark.createDataFrame(rows, FEED_PAGES_SCHEMA)

    table, raw = unique_name("raw_rerun"), os.path.join(scratch, "raw")
    filled = page_bodies([crash], 1)[0]
    ingest_run(spark, feed(filled, filled), dataset, "daily", scratch, table, raw)
    assert spark.table(table).count() == 2
    result = ingest_run(spark, feed("[]"), dataset, "daily", scratch, table, raw)
    assert spark.table(table).count() == 2
    archived = lambda: [r.run_date for r in read_archive(spark, result.archive_path, ["crash_record_id"]).collect()]
    assert archived() == [day(3)]
    ingest_run(spark, feed(), dataset, "daily", scratch, table, raw, run_dates=["2026-09-03"])
    assert archived() == []
    assert spark.table(table).count() == 2
