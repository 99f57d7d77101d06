"""Small raw tables built by the tests, in the raw all-string layout.

All rows here are made up for the tests; they describe no real crash or person.
"""

from __future__ import annotations

import json

from crashlens.schemas import CRASH_RAW_COLUMNS, CRASH_RAW_SCHEMA, PEOPLE_RAW_COLUMNS, PEOPLE_RAW_SCHEMA

# Eight crashes covering the report edge cases: a NULL cause, NOT APPLICABLE
# with a zero share, NULL and 'nan' injury counts, hour 24, two weathers.
CRASHES = [
    dict(crash_record_id="c1", crash_date="2022-01-10T03:00:00.000", crash_hour="3", crash_month="1",
         prim_contributory_cause="WEATHER", weather_condition="SNOW", injuries_total="2", injuries_incapacitating="1"),
    dict(crash_record_id="c2", crash_date="2022-01-11T04:00:00.000", crash_hour="4", crash_month="1",
         prim_contributory_cause="WEATHER", weather_condition="RAIN", injuries_total="1", injuries_incapacitating="0"),
    dict(crash_record_id="c3", crash_date="2023-01-12T09:00:00.000", crash_hour="9", crash_month="1",
         prim_contributory_cause="SPEEDING", weather_condition="RAIN", injuries_total="4", injuries_incapacitating="1"),
    dict(crash_record_id="c4", crash_date="2023-01-13T12:00:00.000", crash_hour="12", crash_month="1",
         prim_contributory_cause="SPEEDING", weather_condition="CLEAR", injuries_total="5", injuries_incapacitating=None),
    dict(crash_record_id="c5", crash_date="2023-02-01T15:00:00.000", crash_hour="15", crash_month="2",
         prim_contributory_cause="SPEEDING", weather_condition="CLEAR", injuries_total="nan", injuries_incapacitating="nan"),
    dict(crash_record_id="c6", crash_date="2023-02-02T19:00:00.000", crash_hour="19", crash_month="2",
         prim_contributory_cause="UNABLE TO DETERMINE", weather_condition="RAIN", injuries_total="1", injuries_incapacitating="0"),
    dict(crash_record_id="c7", crash_date="2023-02-03T00:00:00.000", crash_hour="24", crash_month="2",
         prim_contributory_cause=None, weather_condition="RAIN", injuries_total="1", injuries_incapacitating="1"),
    dict(crash_record_id="c8", crash_date="2023-02-03T23:00:00.000", crash_hour="23", crash_month="2",
         prim_contributory_cause="NOT APPLICABLE", weather_condition="CLEAR", injuries_total="2", injuries_incapacitating="2"),
]

# Eleven people: drivers of several ages and sexes, one passenger, one driver
# of a crash that does not exist.
PEOPLE = [
    dict(person_id="p1", crash_record_id="c1", person_type="DRIVER", sex="M", age="12"),
    dict(person_id="p2", crash_record_id="c1", person_type="DRIVER", sex="F", age="13"),
    dict(person_id="p3", crash_record_id="c2", person_type="DRIVER", sex="F", age="20"),
    dict(person_id="p4", crash_record_id="c2", person_type="DRIVER", sex="X", age="nan"),
    dict(person_id="p5", crash_record_id="c3", person_type="DRIVER", sex="M", age="40"),
    dict(person_id="p6", crash_record_id="c3", person_type="PASSENGER", sex="F", age="0"),
    dict(person_id="p7", crash_record_id="c4", person_type="DRIVER", sex=None, age="65"),
    dict(person_id="p8", crash_record_id="c5", person_type="DRIVER", sex="M", age="-1"),
    dict(person_id="p9", crash_record_id="c5", person_type="DRIVER", sex="M", age=None),
    dict(person_id="p10", crash_record_id="c6", person_type="DRIVER", sex="F", age="39"),
    dict(person_id="p11", crash_record_id="c99", person_type="DRIVER", sex="M", age="64"),
]


def crash_rows(rows):
    return [tuple(r.get(c) for c in CRASH_RAW_COLUMNS) for r in rows]


def people_rows(rows):
    return [tuple(r.get(c) for c in PEOPLE_RAW_COLUMNS) for r in rows]


def raw_crashes(spark, rows=CRASHES):
    return spark.createDataFrame(crash_rows(rows), CRASH_RAW_SCHEMA)


def raw_people(spark, rows=PEOPLE):
    return spark.createDataFrame(people_rows(rows), PEOPLE_RAW_SCHEMA)


def page_bodies(rows, size):
    """Split records into JSON array bodies of ``size`` records, NULL fields omitted."""
    records = [{k: v for k, v in r.items() if v is not None} for r in rows]
    return [json.dumps(records[i:i + size]) for i in range(0, len(records), size)]
