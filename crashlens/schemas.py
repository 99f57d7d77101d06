"""Column layouts of the raw and staged tables.

The raw tables hold every field exactly as the crash API sends it, as nullable
strings. The staged tables type a fixed subset of those columns and add a
label column each.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of the crash dataset, in the order of the raw crash table.
CRASH_RAW_COLUMNS = [
    "crash_record_id", "crash_date", "posted_speed_limit", "traffic_control_device",
    "lighting_condition", "first_crash_type", "trafficway_type", "alignment",
    "roadway_surface_cond", "road_defect", "crash_type", "hit_and_run_i",
    "weather_condition", "damage", "prim_contributory_cause", "sec_contributory_cause",
    "dooring_i", "num_units", "most_severe_injury", "injuries_total", "injuries_fatal",
    "injuries_incapacitating", "injuries_non_incapacitating",
    "injuries_reported_not_evident", "crash_hour", "crash_day_of_week", "crash_month",
    "date_police_notified", "street_no", "street_direction", "street_name",
    "latitude", "longitude", "location",
]

# Field names of the people dataset, in the order of the raw people table.
PEOPLE_RAW_COLUMNS = [
    "person_id", "person_type", "crash_record_id", "vehicle_id", "crash_date",
    "seat_no", "city", "state", "zipcode", "sex", "age", "drivers_license_state",
    "drivers_license_class", "safety_equipment", "airbag_deployed", "ejection",
    "injury_classification", "driver_action", "driver_vision", "physical_condition",
    "pedpedal_action", "pedpedal_visibility", "bac_result", "bac_result_value",
    "cell_phone_use",
]

# Staged crash columns with their types; day_time is derived from crash_hour.
CRASH_STAGED_TYPES = [
    ("crash_record_id", "string"), ("crash_date", "timestamp"),
    ("posted_speed_limit", "decimal"), ("traffic_control_device", "string"),
    ("lighting_condition", "string"), ("first_crash_type", "string"),
    ("trafficway_type", "string"), ("alignment", "string"),
    ("roadway_surface_cond", "string"), ("road_defect", "string"),
    ("crash_type", "string"), ("hit_and_run_i", "string"),
    ("weather_condition", "string"), ("damage", "string"),
    ("prim_contributory_cause", "string"), ("sec_contributory_cause", "string"),
    ("dooring_i", "string"), ("num_units", "decimal"),
    ("most_severe_injury", "string"), ("injuries_total", "double"),
    ("injuries_fatal", "double"), ("injuries_incapacitating", "double"),
    ("injuries_non_incapacitating", "double"), ("crash_hour", "decimal"),
    ("crash_day_of_week", "decimal"), ("crash_month", "decimal"),
]
CRASH_STAGED_COLUMNS = [c for c, _ in CRASH_STAGED_TYPES] + ["day_time"]

# Staged people columns with their types; age_group is derived from age.
PEOPLE_STAGED_TYPES = [
    ("person_id", "string"), ("person_type", "string"), ("crash_record_id", "string"),
    ("crash_date", "timestamp"), ("seat_no", "decimal"), ("city", "string"),
    ("state", "string"), ("sex", "string"), ("age", "double"),
    ("drivers_license_state", "string"), ("drivers_license_class", "string"),
    ("safety_equipment", "string"), ("airbag_deployed", "string"),
    ("ejection", "string"), ("injury_classification", "string"),
    ("driver_action", "string"), ("driver_vision", "string"),
    ("physical_condition", "string"), ("pedpedal_action", "string"),
    ("pedpedal_visibility", "string"), ("bac_result", "string"),
    ("bac_result_value", "double"), ("cell_phone_use", "boolean"),
]
PEOPLE_STAGED_COLUMNS = [c for c, _ in PEOPLE_STAGED_TYPES] + ["age_group"]

DECIMAL = T.DecimalType(38, 9)


def string_schema(columns: list[str]) -> T.StructType:
    """An all-string, all-nullable schema with the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CRASH_RAW_SCHEMA = string_schema(CRASH_RAW_COLUMNS)
PEOPLE_RAW_SCHEMA = string_schema(PEOPLE_RAW_COLUMNS)

RAW_COLUMNS_BY_DATASET = {"crashes": CRASH_RAW_COLUMNS, "people": PEOPLE_RAW_COLUMNS}
KEY_BY_DATASET = {"crashes": "crash_record_id", "people": "person_id"}

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("dataset_key", T.StringType()),
    T.StructField("run_mode", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
