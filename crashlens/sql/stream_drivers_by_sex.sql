WITH counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'people')
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
records AS (
  SELECT f.run_mode, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN counted USING (page_id)
),
streamed AS (SELECT r->>'person_id' AS person_id, r->>'person_type' AS person_type, r->>'crash_record_id' AS crash_record_id, r->>'vehicle_id' AS vehicle_id, r->>'crash_date' AS crash_date, r->>'seat_no' AS seat_no, r->>'city' AS city, r->>'state' AS state, r->>'zipcode' AS zipcode, r->>'sex' AS sex, r->>'age' AS age, r->>'drivers_license_state' AS drivers_license_state, r->>'drivers_license_class' AS drivers_license_class, r->>'safety_equipment' AS safety_equipment, r->>'airbag_deployed' AS airbag_deployed, r->>'ejection' AS ejection, r->>'injury_classification' AS injury_classification, r->>'driver_action' AS driver_action, r->>'driver_vision' AS driver_vision, r->>'physical_condition' AS physical_condition, r->>'pedpedal_action' AS pedpedal_action, r->>'pedpedal_visibility' AS pedpedal_visibility, r->>'bac_result' AS bac_result, r->>'bac_result_value' AS bac_result_value, r->>'cell_phone_use' AS cell_phone_use FROM records),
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
  FROM streamed
)

SELECT sex, (count(sex))::DOUBLE / NULLIF(((SELECT count(*) FROM stg_people WHERE person_type = 'DRIVER'))::DOUBLE, 0) * 100 AS percentage
FROM stg_people WHERE person_type = 'DRIVER' GROUP BY sex
