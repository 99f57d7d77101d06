"""Landed pages: one fetch per page, record extraction and the daily window."""

import datetime as dt

from pyspark.sql import functions as F

from crashlens.plans.ingest import extract_records
from crashlens.schemas import CRASH_RAW_COLUMNS, FEED_PAGES_SCHEMA
from crashlens.settings import Dataset
from crashlens.sources.pages import quarantine_bad_pages
from handmade import CRASHES, page_bodies

CRASH_DATASET = Dataset("k-crash", "crashes", "crashes_data", "crash_record_id", "crash_date",
                        (":@computed_region_rpca_8um6",), 3, "crashes_raw_data")


def feed(spark, fetches):
    rows = []
    for i, (mode, day, offset, status, body) in enumerate(fetches):
        rows.append((i, "k-crash", mode, day, offset, 10, dt.datetime(2023, 2, 4, 3, i % 60), status, body))
    return spark.createDataFrame(rows, FEED_PAGES_SCHEMA)


def bulk_fetches(size, day=dt.date(2023, 2, 4)):
    return [("bulk", day, i * size, 200, b) for i, b in enumerate(page_bodies(CRASHES, size))] + \
           [("bulk", day, len(CRASHES) + size, 200, "[]")]


def records(spark, fetches, mode="bulk"):
    out = extract_records(feed(spark, fetches), CRASH_DATASET, mode)
    return sorted(tuple(r) for r in out.select(*CRASH_RAW_COLUMNS).collect())


def test_page_size_does_not_change_records(spark):
    results = [records(spark, bulk_fetches(size)) for size in (3, 4, 10)]
    assert len(results[0]) == 8 and results[0] == results[1] == results[2]


def test_refetches_count_once_and_bad_fetches_are_skipped(spark):
    fetches = bulk_fetches(3)
    body = fetches[0][4]
    # Made-up failures: a failed request, a truncated body and a repeated good fetch.
    fetches += [("bulk", fetches[0][1], 0, 503, ""), ("bulk", fetches[0][1], 0, 200, body[:40]),
                ("bulk", fetches[0][1], 0, 200, body)]
    assert len(records(spark, fetches)) == 8


def test_quarantine_marks_superseded_fetches(spark):
    day = dt.date(2023, 2, 4)
    fetches = [("bulk", day, 0, 503, ""), ("bulk", day, 0, 200, "[]"), ("bulk", day, 5, 200, "[{\"a\": ")]
    got = sorted((r.page_offset, r.reason, r.superseded) for r in quarantine_bad_pages(feed(spark, fetches)).collect())
    assert got == [(0, "status", True), (5, "parse", False)]


def test_values_keep_their_text(spark):
    body = '[{"crash_record_id": "n1", "crash_date": "2023-02-04T01:00:00.000", "num_units": 2, ' \
           '"location": {"type": "Point", "coordinates": [1.5, 2]}, "street_name": null, ' \
           '":@computed_region_rpca_8um6": "7", "work_zone_i": "Y"}]'
    out = extract_records(feed(spark, [("bulk", dt.date(2023, 2, 4), 0, 200, body)]), CRASH_DATASET, "bulk",
                          with_extras=True).collect()[0]
    assert out.num_units == "2" and out.street_name is None
    assert out.location == '{"type":"Point","coordinates":[1.5,2]}'
    assert out.extra_fields == {"work_zone_i": "Y"}


def test_daily_window_is_strictly_after_previous_midnight(spark):
    day = dt.date(2023, 2, 4)
    fetches = [("daily", day, 0, 200, b) for b in page_bodies(CRASHES, 10)]
    got = records(spark, fetches, "daily")
    # c7 sits exactly on the cutoff (2023-02-03 00:00) and leaves; c8 is after it.
    assert [r[0] for r in got] == ["c8"]


def test_drop_list_is_applied_without_error_when_absent(spark):
    out = extract_records(feed(spark, bulk_fetches(4)), CRASH_DATASET, "bulk", with_extras=True)
    assert out.where(F.size("extra_fields") > 0).count() == 0


def test_dropping_an_absent_field_returns_rows_unchanged(spark):
    from crashlens.operators.staging import drop_fields
    from handmade import raw_people
    people = raw_people(spark)
    out = drop_fields(people, [":@computed_region_rpca_8um6"])
    assert out.columns == people.columns and out.count() == people.count()


def test_extract_repeats_requests_and_ends_at_an_empty_page(spark):
    from crashlens.sources.recorded import landed_fetches, page_requests, unfinished_extracts

    # Made-up answers: (response_id, dataset, offset, status, body), two records a page.
    answers = [(1, "a", 0, 503, ""), (2, "a", 0, 200, '[{"x"'), (3, "a", 0, 200, "[{}]"), (4, "a", 0, 200, "[{}, {}]"),
               (5, "a", 2, 200, "[]"), (6, "a", 4, 200, "[{}]"), (7, "b", 0, 200, "[{}]"), (8, "b", 2, 503, ""), (9, "b", 4, 200, "[]"),
               (10, "c", 2, 200, "[]")]
    responses = spark.createDataFrame(answers, "response_id long, dataset_key string, page_offset long, http_status int, body string").selectExpr(
        "*", "2 AS page_limit", "date'2025-07-01' AS run_date", "timestamp_ntz'2025-07-01 01:00:00' AS fetched_at")
    requests = page_requests(responses)
    assert sorted(r.page_id for r in landed_fetches(responses, requests).collect()) == [1, 2, 3, 5, 7, 8]
    assert sorted((r.dataset_key, r.pages) for r in unfinished_extracts(requests).collect()) == [("b", 1), ("c", 0)]
