WITH stg_crashes AS (
  SELECT crash_record_id,
         CASE WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?') THEN TRY_CAST(crash_date AS TIMESTAMP) END AS crash_date,
         TRY_CAST(posted_speed_limit AS DECIMAL(38,9)) AS posted_speed_limit,
         traffic_control_device, lighting_condition, first_crash_type, trafficway_type, alignment,
         roadway_surface_cond, road_defect, crash_type, hit_and_run_i, weather_condition, damage,
         prim_contributory_cause, sec_contributory_cause, dooring_i,
         TRY_CAST(num_units AS DECIMAL(38,9)) AS num_units,
         most_severe_injury,
         TRY_CAST(injuries_total AS DOUBLE) AS injuries_total,
         TRY_CAST(injuries_fatal AS DOUBLE) AS injuries_fatal,
         TRY_CAST(injuries_incapacitating AS DOUBLE) AS injuries_incapacitating,
         TRY_CAST(injuries_non_incapacitating AS DOUBLE) AS injuries_non_incapacitating,
         TRY_CAST(crash_hour AS DECIMAL(38,9)) AS crash_hour,
         TRY_CAST(crash_day_of_week AS DECIMAL(38,9)) AS crash_day_of_week,
         TRY_CAST(crash_month AS DECIMAL(38,9)) AS crash_month,
         CASE WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 4 THEN 'midnight' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 9 THEN 'early morning' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 12 THEN 'morning' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 15 THEN 'afternoon' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 19 THEN 'evening' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 24 THEN 'night' END AS day_time
  FROM crashes_data
),
stg_people AS (
  SELECT person_id, person_type, crash_record_id,
         CASE WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?') THEN TRY_CAST(crash_date AS TIMESTAMP) END AS crash_date,
         TRY_CAST(seat_no AS DECIMAL(38,9)) AS seat_no,
         city, state, sex,
         TRY_CAST(age AS DOUBLE) AS age,
         drivers_license_state, drivers_license_class, safety_equipment, airbag_deployed, ejection,
         injury_classification, driver_action, driver_vision, physical_condition, pedpedal_action,
         pedpedal_visibility, bac_result,
         TRY_CAST(bac_result_value AS DOUBLE) AS bac_result_value,
         CASE WHEN cell_phone_use = 'Y' THEN TRUE WHEN cell_phone_use = 'N' THEN FALSE END AS cell_phone_use,
         CASE WHEN TRY_CAST(age AS DOUBLE) IS NULL OR isnan(TRY_CAST(age AS DOUBLE)) OR TRY_CAST(age AS DOUBLE) < 0 THEN NULL WHEN TRY_CAST(age AS DOUBLE) < 13 THEN 'child' WHEN TRY_CAST(age AS DOUBLE) < 20 THEN 'teen' WHEN TRY_CAST(age AS DOUBLE) < 40 THEN 'young adult' WHEN TRY_CAST(age AS DOUBLE) < 65 THEN 'old adult' ELSE 'eldery' END AS age_group
  FROM people_data
),
pairs AS (
  SELECT c.prim_contributory_cause, p.sex, p.age_group, p.age
  FROM stg_crashes c JOIN stg_people p ON c.crash_record_id = p.crash_record_id
  WHERE p.person_type = 'DRIVER' AND c.prim_contributory_cause NOT IN ('UNABLE TO DETERMINE', 'NOT APPLICABLE')
)
SELECT DISTINCT prim_contributory_cause FROM pairs
