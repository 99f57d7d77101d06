"""Full extracts from recorded API answers, landed as page fetches.

An extract asks for the offsets 0, ``page_limit``, twice that and so on, repeats
each request until an answer is usable (status 200 and a JSON array), and ends
after the first empty page. It can go no further than a request without a
usable answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXTRACT = ["dataset_key", "run_date", "page_limit"]
REQUEST = [*EXTRACT, "page_offset"]


def page_requests(responses: DataFrame) -> DataFrame:
    """One row per request on record.

    ``used`` is the response_id of its first usable answer and ``records`` the number of
    records in it, both NULL if there is none. ``made`` tells whether the extract gets to it:
    all pages before it have records. Bodies are read, but not shuffled.
    """
    answers = responses.select(*REQUEST, "response_id", F.when(F.col("http_status") == 200, F.json_array_length("body")).alias("n"))
    usable_id = F.when(F.col("n").isNotNull(), F.col("response_id"))
    requests = answers.groupBy(*REQUEST).agg(F.min(usable_id).alias("used"), F.min_by("n", usable_id).alias("records"))
    before = Window.partitionBy(*EXTRACT).orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    full_pages = F.coalesce(F.count_if(F.col("records") > 0).over(before), F.lit(0))
    return requests.withColumn("made", full_pages * F.col("page_limit") == F.col("page_offset"))


def landed_fetches(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Every answer that the extracts receive, failed ones too, in the layout of ``feed_pages``."""
    received = responses.join(requests.where("made").select(*REQUEST, "used"), REQUEST).where("used IS NULL OR response_id <= used")
    return received.select(
        F.col("response_id").alias("page_id"), "dataset_key", F.lit("bulk").alias("run_mode"), "run_date",
        "page_offset", "page_limit", "fetched_at", "http_status", "body",
    )


def unfinished_extracts(requests: DataFrame) -> DataFrame:
    """Extracts that ended without an empty page, with the number of pages they got."""
    ends = requests.groupBy(*EXTRACT).agg(
        F.count_if(F.col("made") & (F.col("records") == 0)).alias("ends"),
        F.count_if(F.col("made") & F.col("used").isNotNull()).alias("pages"),
    )
    return ends.where("ends = 0").drop("ends")
