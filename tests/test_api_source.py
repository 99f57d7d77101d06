"""The paging API source, driven by page files served through file:// URLs."""

import json
import os

from crashlens.plans.ingest import extract_records
from crashlens.settings import Dataset
from crashlens.sources.api import register_api_source
from handmade import CRASHES

CRASH_DATASET = Dataset("k-crash", "crashes", "crashes_data", "crash_record_id", "crash_date",
                        (":@computed_region_rpca_8um6",), 3, "crashes_raw_data")


def serve_pages(folder, rows, limit, missing=()):
    """Write what the API would answer for each offset; offsets in ``missing`` fail."""
    records = [{k: v for k, v in r.items() if v is not None} for r in rows]
    for i, offset in enumerate(range(0, len(records) + limit, limit)):
        if offset in missing:
            continue
        with open(os.path.join(folder, f"k-crash-{offset}.json"), "w") as f:
            json.dump(records[offset:offset + limit], f)


def read_pages(spark, folder, limit, retries=1):
    register_api_source(spark)
    return (spark.read.format("crash_api")
            .option("url_template", f"file://{folder}/{{dataset_key}}-{{offset}}.json")
            .option("dataset_key", "k-crash").option("run_mode", "bulk").option("run_date", "2023-02-04")
            .option("total_rows", str(len(CRASHES))).option("page_limit", str(limit))
            .option("retries", str(retries)).load())


def test_pages_are_fetched_in_parallel_and_parse_to_the_records(spark, scratch):
    serve_pages(scratch, CRASHES, 3)
    pages = read_pages(spark, scratch, 3)
    assert pages.rdd.getNumPartitions() == 4
    got = sorted(r.crash_record_id for r in extract_records(pages, CRASH_DATASET, "bulk").collect())
    assert got == [f"c{i}" for i in range(1, 9)]


def test_failed_fetches_are_recorded_and_retried(spark, scratch):
    serve_pages(scratch, CRASHES, 4, missing=(4,))
    pages = read_pages(spark, scratch, 4, retries=2).collect()
    failed = [p for p in pages if p.http_status != 200]
    assert {p.page_offset for p in failed} == {4} and len(failed) == 3
    assert len({p.page_id for p in pages}) == len(pages)


def test_daily_window_and_order_go_into_the_request():
    from crashlens.sources.api import CrashApiReader, PageRange
    reader = CrashApiReader({
        "url_template": "https://api.example.invalid/resource/{dataset_key}.json?$limit={limit}&$offset={offset}"
                        "&$order={order}&$where={where}",
        "dataset_key": "k-crash", "key_column": "crash_record_id", "total_rows": "10", "page_limit": "4",
        "run_date": "2023-02-04", "since": "2023-02-03T00:00:00.000", "date_column": "crash_date"})
    assert [p.offset for p in reader.partitions()] == [0, 4, 8, 12]
    url = reader._url(PageRange(1, 4, 4))
    assert url.endswith("$limit=4&$offset=4&$order=crash_record_id"
                        "&$where=crash_date%20%3E%20%272023-02-03T00%3A00%3A00.000%27")


def test_row_count_comes_from_the_count_endpoint(spark, scratch):
    serve_pages(scratch, CRASHES, 3)
    with open(os.path.join(scratch, "k-crash-count.json"), "w") as f:
        json.dump([{"count": str(len(CRASHES))}], f)
    register_api_source(spark)
    pages = (spark.read.format("crash_api")
             .option("url_template", f"file://{scratch}/{{dataset_key}}-{{offset}}.json")
             .option("count_url_template", f"file://{scratch}/{{dataset_key}}-count.json")
             .option("dataset_key", "k-crash").option("run_date", "2023-02-04").option("page_limit", "3").load())
    assert pages.rdd.getNumPartitions() == 4
    got = sorted(r.crash_record_id for r in extract_records(pages, CRASH_DATASET, "bulk").collect())
    assert got == [f"c{i}" for i in range(1, 9)]


def test_rows_beyond_the_count_are_read_too(spark, scratch):
    serve_pages(scratch, CRASHES, 2)
    register_api_source(spark)
    pages = (spark.read.format("crash_api").option("url_template", f"file://{scratch}/{{dataset_key}}-{{offset}}.json")
             .option("dataset_key", "k-crash").option("run_date", "2023-02-04").option("total_rows", "3").option("page_limit", "2").load())
    assert extract_records(pages, CRASH_DATASET, "bulk").count() == len(CRASHES)
