"""Streams over landed page files: each page once, restarts, state, reports."""

import datetime as dt
import random

import pytest

from crashlens.operators.staging import stage_people
from crashlens.plans import reports
from crashlens.schemas import FEED_PAGES_SCHEMA
from crashlens.settings import Dataset
from crashlens.streaming import StreamPaths, start_dedupe_by_key, start_drivers_by_sex, start_ingest
from crashlens.streaming.ingest import run_to_end
from handmade import CRASHES, PEOPLE, page_bodies, raw_people

CRASH_DATASET = Dataset("k-crash", "crashes", "crashes_data", "crash_record_id", "crash_date",
                        (":@computed_region_rpca_8um6",), 4, "crashes_raw_data")
PEOPLE_DATASET = Dataset("k-people", "people", "people_data", "person_id", "crash_date", (), 4, "people_raw_data")


def land(spark, folder, key, bodies, start_id=0, mode="bulk", day=dt.date(2023, 2, 4), offsets=None):
    rows = []
    for i, body in enumerate(bodies):
        offset = offsets[i] if offsets else i * 100
        rows.append((start_id + i, key, mode, day, offset, 4, dt.datetime(2023, 2, 4, 3, i), 200, body))
    spark.createDataFrame(rows, FEED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def paths(scratch, name):
    return StreamPaths(f"{scratch}/{name}/out", f"{scratch}/{name}/checkpoint")


def test_each_page_once_across_files_and_reruns(spark, scratch):
    landing = f"{scratch}/landing"
    bodies = page_bodies(CRASHES, 4)
    land(spark, landing, "k-crash", bodies)
    p = paths(scratch, "ingest")
    run_to_end(start_ingest(spark, landing, CRASH_DATASET, p))
    # A second file repeats the first page (a refetch) and adds a new page.
    land(spark, landing, "k-crash", [bodies[0], page_bodies([dict(CRASHES[0], crash_record_id="c9")], 4)[0]],
         start_id=10, offsets=[0, 800])
    run_to_end(start_ingest(spark, landing, CRASH_DATASET, p))
    run_to_end(start_ingest(spark, landing, CRASH_DATASET, p))
    keys = sorted(r[0] for r in spark.read.parquet(p.output).select("crash_record_id").collect())
    assert keys == ["c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8", "c9"]


def test_ingest_shuffles_no_bodies_and_reads_odd_paths(spark, scratch):
    from crashlens.streaming.ingest import landed_pages, with_place
    landing = f"{scratch}/landed pages+100%25"
    land(spark, landing, "k-crash", page_bodies(CRASHES, 2))
    chosen = with_place(spark.read.parquet(landing)).where("page_offset IN (0, 200)").select("landed_file", "landed_row")
    for limit in (10, 0):  # broadcast places, then a shuffled join
        assert sorted(r.page_offset for r in landed_pages(chosen, limit).collect()) == [0, 200]
    p = paths(scratch, "odd")
    query = start_ingest(spark, landing, CRASH_DATASET, p)
    run_to_end(query)
    assert spark.read.parquet(p.output).count() == len(CRASHES)
    shuffled = [line for line in query._jsq.explainInternal(True).splitlines() if "Exchange" in line]
    assert shuffled and not any("body" in line for line in shuffled)


def test_ingest_of_nothing_leaves_an_empty_table(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, "k-people", page_bodies(PEOPLE[:2], 2))
    p = paths(scratch, "nothing")
    run_to_end(start_ingest(spark, landing, CRASH_DATASET, p))
    assert spark.read.parquet(p.output).count() == 0


def test_quarantine_forgets_pages_once_a_usable_fetch_arrives(spark, scratch):
    from crashlens.streaming import start_quarantine
    landing = f"{scratch}/landing"
    good = page_bodies(CRASHES, 4)
    land(spark, landing, "k-crash", [good[0], "[{cut", ""], offsets=[0, 4, 8])  # bodies cut short, made up for this test
    p = paths(scratch, "quarantine")
    run_to_end(start_quarantine(spark, landing, p))
    assert sorted(r.page_offset for r in spark.read.parquet(p.output).collect()) == [4, 8]
    land(spark, landing, "k-crash", [good[1], good[1], good[1], "[{cut"], start_id=10, offsets=[4, 4, 4, 8])
    run_to_end(start_quarantine(spark, landing, p))
    left = spark.read.parquet(p.output).collect()
    assert [(r.page_offset, r.fetches, r.page_id, r.reason) for r in left] == [(8, 2, 13, "parse")]


def test_dedupe_state_survives_restart(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, "k-crash", page_bodies(CRASHES[:4], 4))
    p = paths(scratch, "dedupe")
    run_to_end(start_dedupe_by_key(spark, landing, CRASH_DATASET, p))
    # A later daily load returns c1 and c2 again, plus c5.
    land(spark, landing, "k-crash", page_bodies([CRASHES[0], CRASHES[1], CRASHES[4]], 4), start_id=10,
         mode="daily", day=dt.date(2023, 2, 5))
    run_to_end(start_dedupe_by_key(spark, landing, CRASH_DATASET, p))
    keys = sorted(r[0] for r in spark.read.parquet(p.output).select("crash_record_id").collect())
    assert keys == ["c1", "c2", "c3", "c4", "c5"]


def test_drivers_by_sex_stream_equals_batch_report(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, "k-people", page_bodies(PEOPLE[:6], 3))
    p = paths(scratch, "drivers")
    run_to_end(start_drivers_by_sex(spark, landing, PEOPLE_DATASET, p))
    land(spark, landing, "k-people", page_bodies(PEOPLE[6:], 3), start_id=10, offsets=[600, 900])
    run_to_end(start_drivers_by_sex(spark, landing, PEOPLE_DATASET, p))
    got = sorted((r.sex or "", round(r.percentage, 9)) for r in spark.read.parquet(p.output).collect())
    want = sorted((r.sex or "", round(r.percentage, 9)) for r in reports.drivers_by_sex(stage_people(raw_people(spark))).collect())
    assert got == want


@pytest.mark.parametrize("stop_after", [1, 2])
def test_stop_and_restart_loses_and_repeats_nothing(spark, scratch, stop_after):
    landing = f"{scratch}/landing"
    for i, body in enumerate(page_bodies(CRASHES, 2)):
        land(spark, landing, "k-crash", [body], start_id=i, offsets=[i * 2])
    p = paths(scratch, "resume")
    first = start_ingest(spark, landing, CRASH_DATASET, p, trigger={"processingTime": "0 seconds"},
                         max_files_per_trigger=1)
    import time
    deadline = time.time() + 60
    while time.time() < deadline and (first.lastProgress is None or first.lastProgress["batchId"] + 1 < stop_after):
        time.sleep(0.05)
    first.stop()
    run_to_end(start_ingest(spark, landing, CRASH_DATASET, p, max_files_per_trigger=1))
    run_to_end(start_ingest(spark, landing, CRASH_DATASET, p, max_files_per_trigger=1))
    keys = sorted(r[0] for r in spark.read.parquet(p.output).select("crash_record_id").collect())
    assert keys == [f"c{i}" for i in range(1, 9)]


def test_daily_counts_drop_records_behind_the_watermark(spark, scratch):
    from crashlens.streaming import start_daily_counts
    landing = f"{scratch}/landing"

    def crash(key, when):
        return dict(CRASHES[0], crash_record_id=key, crash_date=when)

    first = [crash("a1", "2023-03-01T08:00:00.000"), crash("a2", "2023-03-01T09:00:00.000"),
             crash("a2", "2023-03-01T09:00:00.000"), crash("b1", "2023-03-06T10:00:00.000")]
    land(spark, landing, "k-crash", page_bodies(first, 10))
    p = paths(scratch, "daily")
    run_to_end(start_daily_counts(spark, landing, CRASH_DATASET, p, lateness="2 days", max_files_per_trigger=1))
    # The watermark now stands at 2023-03-04 10:00: a crash of 03-02 arrives too late, one of 03-05 is kept.
    later = [crash("c1", "2023-03-02T12:00:00.000"), crash("d1", "2023-03-05T12:00:00.000")]
    land(spark, landing, "k-crash", page_bodies(later, 10), start_id=10, mode="daily", day=dt.date(2023, 3, 6))
    run_to_end(start_daily_counts(spark, landing, CRASH_DATASET, p, lateness="2 days", max_files_per_trigger=1))
    got = sorted((r.crash_day, r.crashes) for r in spark.read.parquet(p.output).collect())
    # Only days wholly behind the watermark are final; the repeated a2 counts once, c1 is dropped.
    assert got == [(dt.date(2023, 3, 1), 2)]


def test_crash_and_people_streams_pair_in_any_order_and_forget(spark, scratch):
    from crashlens.streaming import start_crash_people_join
    rng = random.Random(2)
    crashes, people, want = {}, {}, []
    for n in range(30):  # runs of 30 days, of which records return now and then
        day = dt.date(2026, 1, 1) + dt.timedelta(days=n)
        crashes[day] = [dict(CRASHES[0], crash_record_id=f"c{k}") for k in range(max(0, n - 12), n + 1) if k == n or rng.random() < 0.3]
        people[day] = [dict(PEOPLE[0], person_id=f"p{k}-{n}", crash_record_id=f"c{k}") for k in range(max(0, n - 9), n + 3)]
    for c_day, c_rows in crashes.items():
        for p_day, p_rows in people.items():
            if abs((c_day - p_day).days) <= 7:
                want += [(c["crash_record_id"], p["person_id"], c_day, p_day) for c in c_rows for p in p_rows if c["crash_record_id"] == p["crash_record_id"]]
    landing, p = f"{scratch}/landing", paths(scratch, "pairs")
    query, days = None, sorted(crashes)
    for part in (days[:10], days[10:11], days[11:]):
        for i, day in enumerate(part):
            loads = [("k-crash", crashes[day]), ("k-people", people[day])]
            for key, rows in rng.sample(loads, 2):
                for at, body in enumerate(page_bodies(rows, 5)):
                    land(spark, landing, key, [body], mode="reported", day=day, offsets=[at * 5])
        query = start_crash_people_join(spark, landing, CRASH_DATASET, PEOPLE_DATASET, p, max_files_per_trigger=40)
        run_to_end(query)
    run_to_end(start_crash_people_join(spark, landing, CRASH_DATASET, PEOPLE_DATASET, p))
    got = [(r.crash_record_id, r.person_id, r.crash_run_date, r.person_run_date) for r in spark.read.parquet(p.output).collect()]
    assert sorted(got) == sorted(want)
    kept = max(s["numRowsTotal"] for s in query.lastProgress["stateOperators"] if "Join" in s["operatorName"])
    assert kept < (sum(map(len, crashes.values())) + sum(map(len, people.values()))) / 2


def test_severity_stream_equals_batch_report(spark, scratch):
    import math
    from crashlens.operators.staging import stage_crashes
    from crashlens.streaming import start_severity_by_cause
    from handmade import raw_crashes
    landing = f"{scratch}/landing"
    bodies = page_bodies(CRASHES, 3)
    land(spark, landing, "k-crash", bodies[:2])
    p = paths(scratch, "severity")
    run_to_end(start_severity_by_cause(spark, landing, CRASH_DATASET, p))
    land(spark, landing, "k-crash", bodies[2:], start_id=10, offsets=[600])
    run_to_end(start_severity_by_cause(spark, landing, CRASH_DATASET, p))

    def norm(rows):
        return sorted(((r[0] or ""), "nan" if r[1] is not None and math.isnan(r[1]) else r[1]) for r in rows)

    want = reports.severity_by_cause(stage_crashes(raw_crashes(spark))).collect()
    assert norm(spark.read.parquet(p.output).collect()) == norm(want)
