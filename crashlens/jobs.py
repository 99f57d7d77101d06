"""Runnable jobs: one function per query, each taking (spark, data_dir).

``data_dir`` is the folder holding the tables as ``<name>.parquet``:
``crashes_data`` and ``people_data`` (raw rows as the API sent them),
``feed_pages`` (every landed page fetch) and ``datasets`` (per-dataset
settings). Jobs that write (archives, raw and staged tables) write under a new
folder in the session's checkpoint dir and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import (
    age_group, date_path, day_time, iso_millis_text, percentage, previous_day_cutoff,
    register_sql_functions, round_half_away, to_decimal, to_double, to_timestamp_ntz, yes_no_flag,
)
from crashlens.functions.labels import DAY_TIME_LABELS
from crashlens.operators import audits, filters, quality, relational, staging
from crashlens.operators.dedupe import newest_per_key
from crashlens.operators.staging import drop_fields, stage_crashes, stage_people, with_crash_year
from crashlens.plans import circumstances, extract_changes, hotspots, reported, reports, streets
from crashlens.plans.cycle import Lake, bootstrap, run_day
from crashlens.plans.ingest import extract_records, ingest_run, placed_records, read_archive
from crashlens.plans.refresh import rebuild_staged, replay_late_rows, replay_refresh, upsert_records
from crashlens.plans.revisions import RevisionHistory
from crashlens.plans.widen import append_runs, widen_raw_table
from crashlens.schemas import (
    CRASH_RAW_COLUMNS, CRASH_STAGED_COLUMNS, PEOPLE_STAGED_COLUMNS, RAW_COLUMNS_BY_DATASET,
)
from crashlens.settings import cut_lineage, max_value, unique_name, work_dir
from crashlens.sinks.tables import (
    append_to_table, overwrite_touched_partitions, write_dated_archive, write_year_partitioned,
)
from crashlens.sources.pages import counted_fetches, page_records, raw_rows_after
from crashlens.sources.pages import quarantine_bad_pages as quarantine
from crashlens.sources.recorded import landed_fetches, page_requests, unfinished_extracts
from crashlens.sources.tables import TableSource
from crashlens.streaming import (
    StreamPaths, start_crash_people_join, start_daily_counts, start_dedupe_by_key, start_drivers_by_sex, start_ingest,
    start_quarantine, start_severity_by_cause,
)
from crashlens.streaming.ingest import run_to_end

CAUSE = relational.CAUSE
KEY = relational.KEY


def _src(spark: SparkSession, data_dir: str) -> TableSource:
    return TableSource(spark, data_dir)


def staged_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crash rows typed and labelled (stg_crashes)."""
    return stage_crashes(_src(spark, data_dir).read("crashes_data"))


def staged_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw person rows typed and labelled (stg_people)."""
    return stage_people(_src(spark, data_dir).read("people_data"))


# ---------------------------------------------------------------- column functions

def fn_day_time(spark, data_dir):
    """Each raw crash's hour text with its time-of-day label."""
    raw = _src(spark, data_dir).read("crashes_data")
    return raw.select(KEY, "crash_hour", day_time(to_decimal(F.col("crash_hour"))).alias("day_time"))


def fn_age_group(spark, data_dir):
    """Each raw person's age text with its age group."""
    raw = _src(spark, data_dir).read("people_data")
    return raw.select("person_id", "age", age_group(to_double(F.col("age"))).alias("age_group"))


def fn_yes_no_flag(spark, data_dir):
    """Each raw person's phone-use text with its three-valued flag."""
    raw = _src(spark, data_dir).read("people_data")
    return raw.select("person_id", "cell_phone_use", yes_no_flag(F.col("cell_phone_use")).alias("flag"))


def fn_cast_timestamp(spark, data_dir, strict: bool = False):
    """Each raw crash date text with its parsed timestamp (NULL, or a failure when strict, if it does not parse)."""
    raw = _src(spark, data_dir).read("crashes_data")
    return raw.select(KEY, "crash_date", to_timestamp_ntz(F.col("crash_date"), strict).alias("parsed"))


def fn_cast_numeric(spark, data_dir, strict: bool = False):
    """Each crash's speed limit and unit count as exact decimals."""
    raw = _src(spark, data_dir).read("crashes_data")
    return raw.select(KEY, to_decimal(F.col("posted_speed_limit"), strict).alias("speed"),
                      to_decimal(F.col("num_units"), strict).alias("units"))


def fn_cast_double(spark, data_dir, strict: bool = False):
    """Each crash's incapacitating and total injury counts as doubles, 'nan' kept as NaN."""
    raw = _src(spark, data_dir).read("crashes_data")
    return raw.select(KEY, to_double(F.col("injuries_incapacitating"), strict).alias("incapacitating"),
                      to_double(F.col("injuries_total"), strict).alias("total"))


def fn_percentage(spark, data_dir):
    """Per staged crash, incapacitating injuries as a percentage of all injuries."""
    return staged_crashes(spark, data_dir).select(
        KEY, percentage(F.col("injuries_incapacitating"), F.col("injuries_total")).alias("pct"))


def fn_round(spark, data_dir):
    """Per staged crash, that percentage rounded to two decimals, halves away from zero."""
    return fn_percentage(spark, data_dir).select(KEY, round_half_away(F.col("pct")).alias("pct2"))


def fn_previous_day(spark, data_dir):
    """Per daily run, the look-back cutoff: midnight starting the day before the run date."""
    feed = _src(spark, data_dir).read("feed_pages")
    runs = feed.where(F.col("run_mode") == "daily").select("dataset_key", "run_date").distinct()
    cutoff = previous_day_cutoff(F.col("run_date"))
    return runs.select("dataset_key", "run_date", cutoff.alias("cutoff"),
                       iso_millis_text(cutoff).alias("cutoff_text"))


def fn_date_path(spark, data_dir):
    """Per ingest run, its day text and dated archive key."""
    src = _src(spark, data_dir)
    runs = src.read("feed_pages").select("dataset_key", "run_mode", "run_date").distinct()
    prefixes = src.read("datasets").select("dataset_key", "archive_prefix")
    return runs.join(prefixes, "dataset_key").select(
        "dataset_key", "run_mode", "run_date",
        F.date_format("run_date", "yyyy-MM-dd").alias("run_day"),
        date_path(F.col("archive_prefix"), F.col("run_date")).alias("lake_key"))


def sql_functions(spark, data_dir):
    """The label functions registered for SQL and applied to every raw person in a SQL query."""
    register_sql_functions(spark)
    view = unique_name("people_data")
    _src(spark, data_dir).read("people_data").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT person_id, age_group(try_cast(age AS DOUBLE)) AS age_group, "
        f"cellphone(cell_phone_use) AS cell_phone_use FROM {view}")


# ---------------------------------------------------------------- staging

def stg_crashes(spark, data_dir):
    """Every raw crash row typed, with its time-of-day label; no row dropped."""
    return staged_crashes(spark, data_dir)


def stg_people(spark, data_dir):
    """Every raw person row typed, with the phone flag and age group; no row dropped."""
    return staged_people(spark, data_dir)


def stringify_columns(spark, data_dir):
    """Every column of the landed page table as text."""
    return staging.stringify_columns(_src(spark, data_dir).read("feed_pages"))


# ---------------------------------------------------------------- filters

def filter_equals(spark, data_dir):
    """The drivers among staged people (person_type exactly 'DRIVER')."""
    return filters.drivers(staged_people(spark, data_dir))


def filter_not_equals(spark, data_dir):
    """Staged people whose sex is recorded and not 'X'."""
    return filters.without_sex_x(staged_people(spark, data_dir))


def filter_not_in(spark, data_dir):
    """Staged crashes with a known primary cause."""
    return filters.with_known_cause(staged_crashes(spark, data_dir))


def filter_not_nan(spark, data_dir):
    """Staged crashes whose incapacitating count is a real number."""
    return filters.with_real_incapacitating(staged_crashes(spark, data_dir))


def filter_high_water_mark(spark, data_dir):
    """Rows newer than a stand-in target holding the source rows before 2026."""
    source = staged_crashes(spark, data_dir)
    target = source.where(F.col("crash_date") < F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    mark = target.agg(F.max("crash_date")).scalar()
    return filters.after_mark(source, mark)


# ---------------------------------------------------------------- joins and subqueries

def join_crash_people(spark, data_dir):
    """Every staged person paired with the staged crash rows of their crash."""
    return relational.pair_crash_people(staged_crashes(spark, data_dir), staged_people(spark, data_dir))


def correlated_count(spark, data_dir):
    """Each staged crash row with the number of driver rows of its crash."""
    return relational.drivers_per_crash(staged_crashes(spark, data_dir), staged_people(spark, data_dir))


def correlated_sum(spark, data_dir):
    """Per primary cause, total injuries over crashes whose incapacitating count is a real number."""
    return relational.injury_total_by_cause(staged_crashes(spark, data_dir))


def scalar_subquery(spark, data_dir):
    """Drivers per sex beside the count of all drivers."""
    d = filters.drivers(staged_people(spark, data_dir))
    per_sex = relational.count_non_null(d, "sex", "n")
    return per_sex.withColumn("all_drivers", d.agg(F.count(F.lit(1))).scalar())


# ---------------------------------------------------------------- aggregations

def agg_count_rows(spark, data_dir):
    """Staged crashes per weather condition."""
    return relational.count_rows(staged_crashes(spark, data_dir), "weather_condition", "n")


def agg_count_non_null(spark, data_dir):
    """Drivers per sex, counting the sex values, so missing sex reports 0."""
    return relational.count_non_null(filters.drivers(staged_people(spark, data_dir)), "sex", "n")


def agg_sum(spark, data_dir):
    """Total injuries per primary cause (NaN propagates, NULL skipped)."""
    return relational.sum_by(staged_crashes(spark, data_dir), CAUSE, "injuries_total", "injuries")


def agg_max_timestamp(spark, data_dir):
    """The newest crash timestamp of each staged table: its high-water mark."""
    c = staged_crashes(spark, data_dir).agg(F.max("crash_date").alias("max_crash_date"))
    p = staged_people(spark, data_dir).agg(F.max("crash_date").alias("max_crash_date"))
    return (c.select(F.lit("stg_crashes").alias("table_name"), "max_crash_date")
            .unionByName(p.select(F.lit("stg_people").alias("table_name"), "max_crash_date")))


def agg_distinct_keys(spark, data_dir):
    """The distinct known causes among (driver, crash) pairs."""
    pairs = relational.weighted_driver_pairs(staged_crashes(spark, data_dir), staged_people(spark, data_dir), [])
    return pairs.select(CAUSE)


def agg_share_pivot(spark, data_dir):
    """Per crash month, the percentage of crashes in clear, rain and snow weather."""
    return relational.share_pivot(staged_crashes(spark, data_dir), "crash_month", "weather_condition",
                                  ["CLEAR", "RAIN", "SNOW"], ["clear_ratio", "rain_ratio", "snow_ratio"])


def sort_ascending(spark, data_dir):
    """All staged crashes by crash time, oldest first, undated first."""
    s = staged_crashes(spark, data_dir).select(KEY, "crash_date", CAUSE)
    return relational.order_ascending(s, "crash_date", KEY)


def sort_descending(spark, data_dir):
    """All staged crashes by total injuries, most first, then NaN, then NULL."""
    s = staged_crashes(spark, data_dir).select(KEY, "injuries_total")
    return relational.order_desc_numbers_first(s, "injuries_total", KEY)


def crashes_per_year(spark, data_dir):
    """Staged rows and distinct crashes per crash year."""
    return audits.rows_per_year(staged_crashes(spark, data_dir))


def busiest_crashes_top10(spark, data_dir):
    """The ten crash keys with the most person rows, a view of key skew."""
    return audits.busiest_keys(_src(spark, data_dir).read("people_data"), 10)


def approx_distinct_crashes_by_cause(spark, data_dir):
    """Distinct crashes per primary cause, estimated with HyperLogLog++ (1% relative error)."""
    return audits.approx_distinct_by(staged_crashes(spark, data_dir), CAUSE, KEY)


def approx_driver_age_quantiles(spark, data_dir):
    """Median and 90th-percentile driver age per known cause."""
    return audits.driver_age_quantiles(staged_crashes(spark, data_dir), staged_people(spark, data_dir))


# ---------------------------------------------------------------- reports

def severity_by_cause(spark, data_dir):
    """Incapacitating share of injuries per primary cause, highest first."""
    return reports.severity_by_cause(staged_crashes(spark, data_dir))


def cause_by_driver_age(spark, data_dir):
    """Age-group mix of drivers per known primary cause."""
    return reports.cause_by_driver_age(staged_crashes(spark, data_dir), staged_people(spark, data_dir))


def cause_by_driver_sex(spark, data_dir):
    """Female and male shares of drivers per known primary cause."""
    return reports.cause_by_driver_sex(staged_crashes(spark, data_dir), staged_people(spark, data_dir))


def drivers_by_sex(spark, data_dir):
    """Each recorded sex as a share of all drivers."""
    return reports.drivers_by_sex(staged_people(spark, data_dir))


def daytime_share_by_month(spark, data_dir):
    """Time-of-day mix of crashes per calendar month."""
    return reports.daytime_share_by_month(staged_crashes(spark, data_dir))


def weather_influence(spark, data_dir):
    """Per weather condition, the share of its crashes caused by weather."""
    return reports.weather_influence(staged_crashes(spark, data_dir))


def weather_influence_by_day(spark, data_dir):
    """Per weather condition, the share of its crash days with a weather-caused crash."""
    return reports.weather_influence_by_day(staged_crashes(spark, data_dir))


def severity_by_cause_for_year(spark, data_dir, year: int = 2025):
    """Write staged crashes partitioned by year, then read back only ``year``."""
    path = work_dir(spark, "stg_crashes_by_year") + "/stg_crashes"
    write_year_partitioned(with_crash_year(staged_crashes(spark, data_dir)), path)
    return reports.severity_by_cause_for_year(spark.read.parquet(path), year)


def crash_hotspots(spark, data_dir):
    """Crashes and severe crashes per grid cell of the city, with the crashes around, busiest first."""
    return hotspots.crash_hotspots(_src(spark, data_dir).read("crashes_data"))


def secondary_crashes(spark, data_dir):
    """Episodes of crashes that follow one another on a street within half an hour."""
    return streets.secondary_crashes(_src(spark, data_dir).read("crashes_data"))


def street_risk_history(spark, data_dir):
    """Each crash with the number of crashes on its street in the 28 days before."""
    return streets.street_risk_history(_src(spark, data_dir).read("crashes_data"))


def crash_circumstances(spark, data_dir):
    """Causes, weather, light and road surfaces that often meet in crashes, with how severe those are."""
    return circumstances.crash_circumstances(staged_crashes(spark, data_dir))


def publish_report_views(spark, data_dir):
    """Publish the six reports as views; returns each view's name and current row count."""
    names = reports.publish_report_views(spark, staged_crashes(spark, data_dir), staged_people(spark, data_dir))
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("view_name"), "rows")
              for n in names]
    return relational.union_by_name(*counts)


# ---------------------------------------------------------------- checks and audits

def check_not_null(spark, data_dir):
    """Staged crash rows without a key (the not-null assertion's failures)."""
    return quality.null_key_rows(staged_crashes(spark, data_dir), KEY)


def check_unique(spark, data_dir):
    """Staged crash keys occurring more than once (the unique assertion's failures)."""
    return quality.duplicate_keys(staged_crashes(spark, data_dir), KEY)


def check_accepted_values(spark, data_dir):
    """Time-of-day labels outside the six accepted ones (a warning-level assertion)."""
    return quality.unaccepted_values(staged_crashes(spark, data_dir), "day_time", DAY_TIME_LABELS)


def orphan_people(spark, data_dir):
    """People whose crash key is missing or matches no crash row."""
    src = _src(spark, data_dir)
    return audits.orphan_people(src.read("people_data"), src.read("crashes_data"))


def raw_exact_duplicates(spark, data_dir):
    """Raw crash rows repeated identically in every column, with their copy counts."""
    return audits.exact_duplicates(_src(spark, data_dir).read("crashes_data"))


def unparseable_values_audit(spark, data_dir):
    """Per typed raw column, how many non-NULL values staging turns into NULL."""
    src = _src(spark, data_dir)
    return audits.unparseable_counts(src.read("crashes_data"), "crashes_data").unionByName(
        audits.unparseable_counts(src.read("people_data"), "people_data"))


def raw_column_profile(spark, data_dir):
    """Per raw crash column: rows, NULLs and distinct values."""
    return audits.column_profile(_src(spark, data_dir).read("crashes_data"))


def schema_drift_report(spark, data_dir):
    """Every field each dataset's API sent, when it first came, and whether the raw table declares it."""
    src = _src(spark, data_dir)
    datasets = src.datasets()
    records = page_records(counted_fetches(src.read("feed_pages")))
    declared = {d.dataset_key: RAW_COLUMNS_BY_DATASET[d.dataset_name] for d in datasets.values()}
    return audits.field_drift(spark, records, declared)


def quarantine_bad_pages(spark, data_dir):
    """Every unusable page fetch, why, and whether another fetch of the page is usable."""
    return quarantine(_src(spark, data_dir).read("feed_pages"))


# ---------------------------------------------------------------- sources

def source_table_scan(spark, data_dir):
    """The raw crash table, resolved by dataset name through the settings table."""
    return _src(spark, data_dir).raw("crashes")


def live_page_fetch(spark, data_dir):
    """Every fetch of the full extracts, paged until the API has no more rows; warns of extracts that end early."""
    responses = _src(spark, data_dir).read("api_responses")
    requests = cut_lineage(page_requests(responses))
    for extract in unfinished_extracts(requests).toLocalIterator():
        logging.getLogger(__name__).warning("extract ended without an empty page: %s", extract.asDict())
    return landed_fetches(responses, requests)


def full_extract_changes(spark, data_dir):
    """Records added, changed or removed between the full extracts of consecutive nights."""
    src = _src(spark, data_dir)
    return extract_changes.full_extract_changes(src.read("api_responses"), src.read("datasets"))


def source_daily_window(spark, data_dir):
    """Raw crash rows after the start of the day before the run date.

    The run date is the day after the newest parseable crash_date.
    """
    raw = _src(spark, data_dir).read("crashes_data")
    newest = max_value(raw.select(to_timestamp_ntz(F.col("crash_date")).alias("parsed")), "parsed")
    if newest is None:
        return raw.where(F.lit(False))
    cutoff_date = newest.date().isoformat()  # run date minus one day
    return raw_rows_after(raw, "crash_date", cutoff_date)


def _landed_records(spark, data_dir, dataset_name):
    src = _src(spark, data_dir)
    ds = src.datasets()[dataset_name]
    feed = src.read("feed_pages").where(F.col("dataset_key") == ds.dataset_key)
    return ds, page_records(counted_fetches(feed))


def source_paged_json(spark, data_dir):
    """Every record of the counted crash pages, both run modes, fields as sent.

    Declared columns plus the dataset's dropped fields (still present here),
    with the page offset, run mode and run date of each record.
    """
    ds, records = _landed_records(spark, data_dir, "crashes")
    return records.select(*[F.col("record").getItem(c).alias(c) for c in CRASH_RAW_COLUMNS + list(ds.drop_columns)],
                          "page_offset", "run_mode", "run_date")


def drop_computed_column(spark, data_dir):
    """Landed crash records with the API's computed-region field removed."""
    ds = _src(spark, data_dir).datasets()["crashes"]
    return drop_fields(source_paged_json(spark, data_dir), ds.drop_columns)


def union_by_name(spark, data_dir):
    """The raw crash table stacked with the daily crash increments by column name; run_date NULL for the former."""
    src = _src(spark, data_dir)
    ds = src.datasets()["crashes"]
    daily = extract_records(src.read("feed_pages"), ds, "daily").drop("run_mode")
    return relational.union_by_name(src.read("crashes_data"), daily)


# ---------------------------------------------------------------- ingest and sinks

def _ingest(spark, data_dir, dataset_name, run_mode):
    src = _src(spark, data_dir)
    ds = src.datasets()[dataset_name]
    root = work_dir(spark, f"ingest_{dataset_name}_{run_mode}")
    result = ingest_run(spark, src.read("feed_pages"), ds, run_mode, root,
                        unique_name(ds.raw_table), f"{root}/{ds.raw_table}")
    return read_archive(spark, result.archive_path, RAW_COLUMNS_BY_DATASET[dataset_name], run_mode).drop("run_mode")


def ingest_crashes_bulk(spark, data_dir):
    """Bulk crash load: quarantine, archive, raw append; returns the archived records."""
    return _ingest(spark, data_dir, "crashes", "bulk")


def ingest_crashes_daily(spark, data_dir):
    """Daily crash loads, run by run: quarantine, archive, raw append; returns the archived records."""
    return _ingest(spark, data_dir, "crashes", "daily")


def ingest_people_bulk(spark, data_dir):
    """Bulk people load: quarantine, archive, raw append; returns the archived records."""
    return _ingest(spark, data_dir, "people", "bulk")


def ingest_people_daily(spark, data_dir):
    """Daily people loads, run by run: quarantine, archive, raw append; returns the archived records."""
    return _ingest(spark, data_dir, "people", "daily")


def sink_table_append(spark, data_dir):
    """A raw table seeded with crashes_data, then the bulk extract appended twice."""
    src = _src(spark, data_dir)
    ds = src.datasets()["crashes"]
    root = work_dir(spark, "raw_append")
    table, path = unique_name("crashes_data"), f"{root}/crashes_data"
    append_to_table(src.read("crashes_data"), table, path)
    bulk = extract_records(src.read("feed_pages"), ds, "bulk").select(*CRASH_RAW_COLUMNS)
    bulk_path = f"{root}/bulk_extract"
    bulk.write.mode("overwrite").parquet(bulk_path)
    for _ in range(2):
        append_to_table(spark.read.parquet(bulk_path), table, path)
    return spark.table(table)


def sink_dated_parquet(spark, data_dir):
    """Archive every run of the crash records, write the bulk run again, read back."""
    src = _src(spark, data_dir)
    ds = src.datasets()["crashes"]
    root = work_dir(spark, "dated_archive")
    records = extract_records(src.read("feed_pages"), ds, None, with_extras=True, windowed=False)
    path = f"{root}/{ds.archive_prefix}"
    write_dated_archive(records, path)
    write_dated_archive(spark.read.parquet(path).where(F.col("run_mode") == "bulk")
                        .withColumn("run_date", F.make_date("ingest_year", "ingest_month", "ingest_day"))
                        .drop("ingest_year", "ingest_month", "ingest_day"), path)
    return spark.read.parquet(path).select(*CRASH_RAW_COLUMNS, "run_mode", "ingest_year", "ingest_month", "ingest_day")


def sink_year_partitioned(spark, data_dir):
    """Staged crashes written partitioned by crash year (NULL year its own partition), read back."""
    path = work_dir(spark, "stg_crashes_by_year") + "/stg_crashes"
    write_year_partitioned(with_crash_year(staged_crashes(spark, data_dir)), path)
    return spark.read.parquet(path).select(*CRASH_STAGED_COLUMNS, "crash_year")


def sink_insert_overwrite(spark, data_dir):
    """Year partitions through 2025, then a batch from July 2025 overwriting the years it holds."""
    staged = with_crash_year(staged_crashes(spark, data_dir))
    path = work_dir(spark, "insert_overwrite") + "/stg_crashes"
    write_year_partitioned(staged.where(F.col("crash_year") <= 2025), path)
    batch = staged.where(F.col("crash_date") >= F.lit("2025-07-01 00:00:00").cast("timestamp_ntz"))
    overwrite_touched_partitions(batch, path)
    return spark.read.parquet(path).select(*CRASH_STAGED_COLUMNS, "crash_year")


def crash_revision_history(spark, data_dir):
    """Every version of each crash record, with the run dates from and until which it was on file.

    The history is written from the bulk runs, then extended by the later ones.
    """
    records = placed_records(_src(spark, data_dir).read("feed_pages"), _src(spark, data_dir).datasets()["crashes"])
    first = max_value(records.where("run_mode = 'bulk'"), "run_date")
    history = RevisionHistory(spark, work_dir(spark, "crash_revisions"))
    if first is None:
        history.add(records)
    else:
        history.add(records.where(F.col("run_date") <= F.lit(first)))
        history.add(records.where(F.col("run_date") > F.lit(first)))
    return history.read()


def widen_raw_crashes(spark, data_dir):
    """The raw crash table with the work-zone field taken in: older loads filled from the archive, the newest as it is loaded."""
    src = _src(spark, data_dir)
    ds = src.datasets()["crashes"]
    root = work_dir(spark, "widen_raw")
    records = placed_records(src.read("feed_pages"), ds, with_extras=True).drop("page_offset", "at")
    write_dated_archive(records.hint("rebalance", "run_mode", "run_date"), f"{root}/archive")
    archive = read_archive(spark, f"{root}/archive", [*CRASH_RAW_COLUMNS, "extra_fields"])
    table, path = unique_name(ds.raw_table), f"{root}/{ds.raw_table}"
    newest = F.lit(max_value(archive, "run_date"))
    append_runs(archive.where(F.col("run_date") < newest), table, path)
    widen_raw_table(spark, table, path, archive, ["work_zone_i"])
    append_runs(archive.where(F.col("run_date") == newest), table, path)
    return spark.table(table)


# ---------------------------------------------------------------- reported and corrected records

def _reported(spark, data_dir, dataset_name):
    src = _src(spark, data_dir)
    return placed_records(src.read("report_pages"), src.datasets()[dataset_name])


def people_with_crash_as_known(spark, data_dir):
    """Each reported person record beside its crash as it was on file that day."""
    return reported.people_with_crash_as_known(_reported(spark, data_dir, "people"), _reported(spark, data_dir, "crashes"))


def double_reports(spark, data_dir):
    """Pairs of crash keys close in time, place and circumstances: crashes that were reported twice."""
    return reported.double_reports(_reported(spark, data_dir, "crashes"))


def distinct_crashes_any_period(spark, data_dir):
    """Distinct crashes sent in every period between two run dates, from a stored summary of each date."""
    sketches = reported.DailyKeySketches(spark, work_dir(spark, "crash_key_sketches"))
    sketches.add(_reported(spark, data_dir, "crashes"))
    return sketches.distinct_by_period()


# ---------------------------------------------------------------- staged tables

def dedupe_by_key(spark, data_dir):
    """The newest staged row per crash key; keyless rows all stay."""
    return newest_per_key(staged_crashes(spark, data_dir), KEY)


def _rebuild(spark, staged, key, name):
    path = work_dir(spark, f"rebuild_{name}") + f"/{name}"
    rebuild_staged(staged, key, path)
    return spark.read.parquet(path).select(*staged.columns, "crash_year")


def rebuild_stg_crashes(spark, data_dir):
    """The staged crash table built in full: newest row per key, partitioned by crash year."""
    return _rebuild(spark, staged_crashes(spark, data_dir), KEY, "stg_crashes")


def rebuild_stg_people(spark, data_dir):
    """The staged people table built in full: newest row per person, partitioned by crash year."""
    return _rebuild(spark, staged_people(spark, data_dir), "person_id", "stg_people")


def accepted_values_by_column(spark, data_dir):
    """Staged values outside the list accepted for their column, per model and column, with their row counts."""
    staged = {"stg_crashes": staged_crashes(spark, data_dir), "stg_people": staged_people(spark, data_dir)}
    found = [quality.unaccepted_values_by_column(staged[model], accepted).select(F.lit(model).alias("model"), "*")
             for model, accepted in quality.ACCEPTED_VALUES.items()]
    return relational.union_by_name(*found)


def staging_test_run(spark, data_dir, raise_on_error: bool = False):
    """The five staging assertions over freshly rebuilt staged tables, one row each.

    Every assertion runs even after a failure. With ``raise_on_error`` the job
    then raises ``AssertionsFailed`` if an error-level assertion failed;
    warnings never do.
    """
    crashes = rebuild_stg_crashes(spark, data_dir)
    people = rebuild_stg_people(spark, data_dir)
    report = quality.run_assertions(spark, {"stg_crashes": crashes, "stg_people": people})
    if raise_on_error:
        quality.raise_for_failures(report)
    return report


def _replay(spark, data_dir, dataset_name, key):
    src = _src(spark, data_dir)
    ds = src.datasets()[dataset_name]
    path = work_dir(spark, f"refresh_{dataset_name}") + f"/stg_{dataset_name}"
    replay_refresh(spark, src.read("feed_pages"), ds, key, path)
    staged_columns = CRASH_STAGED_COLUMNS if dataset_name == "crashes" else PEOPLE_STAGED_COLUMNS
    return spark.read.parquet(path).select(*staged_columns, "crash_year")


def refresh_stg_crashes(spark, data_dir):
    """The staged crash table after replaying the bulk load and every daily load in order."""
    return _replay(spark, data_dir, "crashes", KEY)


def refresh_stg_people(spark, data_dir):
    """The staged people table after replaying the bulk load and every daily load in order."""
    return _replay(spark, data_dir, "people", "person_id")


def upsert_reported_crashes(spark, data_dir):
    """The staged crash table with late and corrected records of every run taken in; the newest run date comes as a refresh."""
    src = _src(spark, data_dir)
    ds = src.datasets()["crashes"]
    records = cut_lineage(relational.union_by_name(*[placed_records(src.read(t), ds) for t in ("feed_pages", "report_pages")]))
    newest = F.lit(max_value(records, "run_date"))
    path = work_dir(spark, "upsert_crashes") + "/stg_crashes"
    upsert_records(spark, records.where(F.col("run_date") < newest), ds, path, target_exists=False)
    upsert_records(spark, records.where(F.col("run_date") == newest), ds, path, target_exists=True)
    return spark.read.parquet(path).select(*CRASH_STAGED_COLUMNS, "crash_year")


def late_rows_audit(spark, data_dir):
    """Per replayed crash load: the mark before it, its rows, and the rows the mark skips."""
    src = _src(spark, data_dir)
    return replay_late_rows(spark, src.read("feed_pages"), src.datasets()["crashes"])


def sink_view(spark, data_dir):
    """Publish staged tables and the six reports as SQL views over year-partitioned tables.

    The staged tables are written once; the views are definitions over them,
    so every read recomputes the report from the tables' current contents.
    Returns the severity report read through its view.
    """
    root = work_dir(spark, "views")
    prefix = unique_name("v") + "_"
    tables = [("stg_crashes", staged_crashes(spark, data_dir)), ("stg_people", staged_people(spark, data_dir))]
    for name, staged in tables:
        write_year_partitioned(with_crash_year(staged), f"{root}/{name}")
        spark.read.parquet(f"{root}/{name}").createOrReplaceTempView(f"{prefix}{name}")
    reports.publish_report_views(spark, spark.table(f"{prefix}stg_crashes"), spark.table(f"{prefix}stg_people"), prefix)
    return spark.table(f"{prefix}severity_by_cause")


def daily_report_cycle(spark, data_dir):
    """Bootstrap a lake with everything before the newest daily run, then run that day's cycle."""
    src = _src(spark, data_dir)
    feed = src.read("feed_pages")
    datasets = src.datasets()
    last = max_value(feed.where(F.col("run_mode") == "daily"), "run_date")
    lake = Lake(work_dir(spark, "daily_cycle"))
    tables = bootstrap(spark, feed, datasets, lake, last)
    return run_day(spark, feed, datasets, lake, tables, last)


# ---------------------------------------------------------------- streaming

def _feed_glob(data_dir: str, table: str = "feed_pages") -> str:
    """A glob naming exactly the landed page file.

    A file stream source lists a folder or a glob, not a single file; the
    bracket matches the last letter literally.
    """
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _stream_paths(spark, purpose):
    root = work_dir(spark, purpose)
    return StreamPaths(f"{root}/out", f"{root}/checkpoint")


def _stream_ingest(spark, data_dir, dataset_name):
    ds = _src(spark, data_dir).datasets()[dataset_name]
    paths = _stream_paths(spark, f"stream_{dataset_name}")
    quarantine_paths = _stream_paths(spark, f"stream_{dataset_name}_quarantine")
    run_to_end(start_quarantine(spark, _feed_glob(data_dir), quarantine_paths))
    for _ in range(2):  # the second run finds no new pages and adds nothing
        run_to_end(start_ingest(spark, _feed_glob(data_dir), ds, paths))
    return spark.read.parquet(paths.output).select(*RAW_COLUMNS_BY_DATASET[dataset_name], "run_mode", "run_date")


def stream_daily_ingest(spark, data_dir):
    """Ingest both datasets' landed pages as streams; records per dataset, run mode and run date."""
    counts = []
    for name in ("crashes", "people"):
        rows = _stream_ingest(spark, data_dir, name)
        counts.append(rows.groupBy("run_mode", "run_date").agg(F.count(F.lit(1)).alias("records"))
                      .select(F.lit(name).alias("dataset_name"), "run_mode", "run_date", "records"))
    return relational.union_by_name(*counts)


def stream_crash_ingest(spark, data_dir):
    """Crash pages ingested as a stream, each page once; the raw table it ends with."""
    return _stream_ingest(spark, data_dir, "crashes")


def stream_people_ingest(spark, data_dir):
    """People pages ingested as a stream, each page once; the raw table it ends with."""
    return _stream_ingest(spark, data_dir, "people")


def stream_dedupe_by_key(spark, data_dir):
    """Each crash emitted once by a stream with checkpointed state of seen keys."""
    ds = _src(spark, data_dir).datasets()["crashes"]
    paths = _stream_paths(spark, "stream_dedupe")
    run_to_end(start_dedupe_by_key(spark, _feed_glob(data_dir), ds, paths))
    return spark.read.parquet(paths.output)


def stream_drivers_by_sex(spark, data_dir):
    """The drivers-by-sex shares kept current by a stream over people pages."""
    ds = _src(spark, data_dir).datasets()["people"]
    paths = _stream_paths(spark, "stream_drivers_by_sex")
    run_to_end(start_drivers_by_sex(spark, _feed_glob(data_dir), ds, paths))
    return spark.read.parquet(paths.output)


def stream_severity_by_cause(spark, data_dir):
    """The severity ratio per cause kept current by a stream over crash pages."""
    ds = _src(spark, data_dir).datasets()["crashes"]
    paths = _stream_paths(spark, "stream_severity")
    run_to_end(start_severity_by_cause(spark, _feed_glob(data_dir), ds, paths))
    return spark.read.parquet(paths.output)


def stream_daily_counts_watermark(spark, data_dir):
    """Distinct crashes per crash day over the page stream, with a two-day lateness bound."""
    ds = _src(spark, data_dir).datasets()["crashes"]
    paths = _stream_paths(spark, "stream_daily_counts")
    run_to_end(start_daily_counts(spark, _feed_glob(data_dir), ds, paths))
    return spark.read.parquet(paths.output)


def stream_crash_people_join(spark, data_dir):
    """Reported crash and person records paired as both stream in, up to seven days apart."""
    datasets = _src(spark, data_dir).datasets()
    paths = _stream_paths(spark, "stream_crash_people")
    for _ in range(2):  # the second run finds no new pages and adds nothing
        run_to_end(start_crash_people_join(spark, _feed_glob(data_dir, "report_pages"), datasets["crashes"], datasets["people"], paths))
    return spark.read.parquet(paths.output)
