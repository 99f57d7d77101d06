WITH counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'people')
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
records AS (
  SELECT f.page_offset, f.run_mode, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN counted USING (page_id)
)
SELECT r->>'person_id' AS person_id, r->>'person_type' AS person_type, r->>'crash_record_id' AS crash_record_id, r->>'vehicle_id' AS vehicle_id, r->>'crash_date' AS crash_date, r->>'seat_no' AS seat_no, r->>'city' AS city, r->>'state' AS state, r->>'zipcode' AS zipcode, r->>'sex' AS sex, r->>'age' AS age, r->>'drivers_license_state' AS drivers_license_state, r->>'drivers_license_class' AS drivers_license_class, r->>'safety_equipment' AS safety_equipment, r->>'airbag_deployed' AS airbag_deployed, r->>'ejection' AS ejection, r->>'injury_classification' AS injury_classification, r->>'driver_action' AS driver_action, r->>'driver_vision' AS driver_vision, r->>'physical_condition' AS physical_condition, r->>'pedpedal_action' AS pedpedal_action, r->>'pedpedal_visibility' AS pedpedal_visibility, r->>'bac_result' AS bac_result, r->>'bac_result_value' AS bac_result_value, r->>'cell_phone_use' AS cell_phone_use, run_date FROM records WHERE run_mode = 'bulk'
