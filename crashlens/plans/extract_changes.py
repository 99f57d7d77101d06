"""What changed between the full extracts of consecutive nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.settings import cut_lineage
from crashlens.sources.pages import RECORD_SCHEMA
from crashlens.sources.recorded import page_requests


def _nights(requests: DataFrame) -> DataFrame:
    """The extract that counts for each dataset and night, with the night compared after it."""
    complete = requests.where("made AND records = 0").groupBy("dataset_key", "run_date").agg(F.max("page_limit").alias("page_limit"))
    nights = Window.partitionBy("dataset_key").orderBy("run_date")
    return complete.select("*", F.lead("run_date").over(nights).alias("next_date"), F.row_number().over(nights).alias("night"))


def full_extract_changes(responses: DataFrame, datasets: DataFrame) -> DataFrame:
    """Records added, changed or removed since the extract before, per dataset and night.

    Extracts that ended early are left out. Records compare by the text of their fields, dropped
    fields aside; an absent field equals NULL. Each record is matched with its own and with the
    following night in one aggregation, by a digest of its fields.
    """
    requests = cut_lineage(page_requests(responses))
    pages = requests.where("made AND records > 0").join(_nights(requests), ["dataset_key", "run_date", "page_limit"])
    pages = pages.select(F.col("used").alias("response_id"), "next_date", "night")
    settings = F.broadcast(datasets.select("dataset_key", "key_column", "drop_columns"))  # one row per dataset
    records = responses.join(pages, "response_id").join(settings, "dataset_key").select(
        "dataset_key", "run_date", "next_date", "night", "page_offset", "key_column", "drop_columns",
        F.posexplode(F.from_json("body", RECORD_SCHEMA)).alias("at", "record"))
    fields = F.expr("map_filter(record, (k, v) -> v IS NOT NULL AND NOT coalesce(array_contains(drop_columns, k), false))")
    digest = F.sha2(F.to_json(F.array_sort(F.map_entries(fields))), 256)
    keyed = records.select("*", F.expr("record[key_column]").alias("record_key"), digest.alias("digest")).where("record_key IS NOT NULL")
    last = keyed.groupBy("dataset_key", "run_date", "next_date", "night", "record_key").agg(
        F.max_by("digest", F.struct("page_offset", "at")).alias("digest"))

    sides = F.expr("""filter(array(
        named_struct('run_date', run_date, 'later', digest, 'earlier', string(null)),
        named_struct('run_date', next_date, 'later', string(null), 'earlier', digest)
    ), s -> s.run_date IS NOT NULL AND (night > 1 OR s.later IS NULL))""")
    compared = last.select("dataset_key", "record_key", F.inline(sides)).groupBy("dataset_key", "run_date", "record_key").agg(
        F.max("later").alias("later"), F.max("earlier").alias("earlier"))
    change = F.expr("CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' WHEN later <> earlier THEN 'changed' END")
    return compared.select("dataset_key", "run_date", "record_key", change.alias("change")).where("change IS NOT NULL")
