"""A Spark data source that pages through the crash API on the executors.

Each input partition is one page (offset, limit) of one dataset; executors
fetch their pages in parallel, retrying failed requests, and every attempt
becomes one row in the landed-page layout (page key, status, fetch time,
body), failed attempts included. The rows can be appended to the landed page
table, and from there the usual page choice, quarantine and ingest apply.

Options:

- ``url_template``: the page URL, formatted with ``dataset_key``, ``limit``,
  ``offset``, ``order`` and ``where`` (URL-encoded).
- ``dataset_key``, ``key_column`` (page order), ``run_mode``, ``run_date``
  ('YYYY-MM-DD').
- ``total_rows``: rows to fetch in parallel. The last page reads on until the API
  signals the end with an empty page, so rows beyond the count arrive too. Without it,
  ``count_url_template`` (formatted like ``url_template``) is requested once
  on the driver and must answer ``[{"count": "<rows>"}]``.
- ``page_limit`` (default 50000), ``since`` (a daily window: only records
  dated after this text), ``date_column``, ``first_page_id``, ``retries``
  (default 3), ``timeout_s`` (default 60), ``app_token`` (sent as a header,
  never stored).

Register it with ``register_api_source(spark)`` and read with
``spark.read.format("crash_api").options(...).load()``.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, dataset_key string, run_mode string, run_date date, page_offset bigint, "
               "page_limit int, fetched_at timestamp_ntz, http_status int, body string")
# Attempts per page get consecutive ids: page_id = first_page_id + page_index * slots + attempt, with more slots if more retries are asked for.
ATTEMPT_SLOTS = 16


class PageRange(InputPartition):
    def __init__(self, index: int, offset: int, limit: int, last: bool = False):
        self.index, self.offset, self.limit, self.last = index, offset, limit, last


def fetch(url: str, timeout_s: float, token: str | None) -> tuple[int, str]:
    """One request: (status, body). Network and HTTP errors become a status and an empty body."""
    request = urllib.request.Request(url, headers={"X-App-Token": token} if token else {})
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, ""
    except (urllib.error.URLError, OSError):
        return 503, ""


def _is_json_array(body: str) -> bool:
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


class CrashApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.limit = int(options.get("page_limit", 50000))
        self.total = int(options["total_rows"]) if "total_rows" in options else self._count()

    def _count(self) -> int:
        o = self.options
        url = o["count_url_template"].format(dataset_key=o["dataset_key"], where=urllib.parse.quote(self._where()))
        status, body = fetch(url, float(o.get("timeout_s", 60)), o.get("app_token"))
        if status != 200:
            raise RuntimeError(f"row count request failed with status {status}")
        return int(json.loads(body)[0]["count"])

    def _where(self) -> str:
        o = self.options
        return f"{o.get('date_column', 'crash_date')} > '{o['since']}'" if o.get("since") else ""

    def partitions(self):
        pages = math.ceil(self.total / self.limit) + 1
        return [PageRange(i, i * self.limit, self.limit, i == pages - 1) for i in range(pages)]

    def _url(self, page: PageRange) -> str:
        o = self.options
        return o["url_template"].format(
            dataset_key=o["dataset_key"], limit=page.limit, offset=page.offset,
            order=urllib.parse.quote(o.get("key_column", "")), where=urllib.parse.quote(self._where()))

    def read(self, page: PageRange):
        """Fetches of the page; the last planned one reads on until the API has no more rows."""
        while True:
            body = "[]"
            for fetched in self._attempts(page):
                yield fetched
                body = fetched[-1]
            if not page.last:
                return
            if not _is_json_array(body):
                raise RuntimeError(f"no usable answer at offset {page.offset}, so rows after it may be missing")
            if not json.loads(body):
                return
            page = PageRange(page.index + 1, page.offset + page.limit, page.limit, True)

    def _attempts(self, page: PageRange):
        o = self.options
        run_date = dt.date.fromisoformat(o["run_date"])
        base = int(o.get("first_page_id", 0)) + page.index * max(ATTEMPT_SLOTS, int(o.get("retries", 3)) + 1)
        retries = int(o.get("retries", 3))
        for attempt in range(retries + 1):
            status, body = fetch(self._url(page), float(o.get("timeout_s", 60)), o.get("app_token"))
            fetched_at = dt.datetime.now().replace(microsecond=0)
            yield (base + attempt, o["dataset_key"], o.get("run_mode", "bulk"), run_date, page.offset,
                   page.limit, fetched_at, status, body)
            if status == 200 and _is_json_array(body):
                return


class CrashApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "crash_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return CrashApiReader(dict(self.options))


def register_api_source(spark: SparkSession) -> None:
    spark.dataSource.register(CrashApiSource)
