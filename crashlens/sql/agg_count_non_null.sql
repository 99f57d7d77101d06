WITH stg_people AS (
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
)
SELECT sex, count(sex) AS n FROM stg_people WHERE person_type = 'DRIVER' GROUP BY sex
