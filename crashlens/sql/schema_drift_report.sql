WITH counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
records AS (
  SELECT f.dataset_key, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN counted USING (page_id)
),
fields AS (SELECT dataset_key, run_date, unnest(json_keys(r)) AS field_name FROM records),
declared AS (
  SELECT d.dataset_key, c.field_name FROM datasets d
  JOIN (SELECT 'crashes' AS dataset_name, unnest(['crash_record_id', 'crash_date', 'posted_speed_limit', 'traffic_control_device', 'lighting_condition', 'first_crash_type', 'trafficway_type', 'alignment', 'roadway_surface_cond', 'road_defect', 'crash_type', 'hit_and_run_i', 'weather_condition', 'damage', 'prim_contributory_cause', 'sec_contributory_cause', 'dooring_i', 'num_units', 'most_severe_injury', 'injuries_total', 'injuries_fatal', 'injuries_incapacitating', 'injuries_non_incapacitating', 'injuries_reported_not_evident', 'crash_hour', 'crash_day_of_week', 'crash_month', 'date_police_notified', 'street_no', 'street_direction', 'street_name', 'latitude', 'longitude', 'location']) AS field_name
        UNION ALL
        SELECT 'people', unnest(['person_id', 'person_type', 'crash_record_id', 'vehicle_id', 'crash_date', 'seat_no', 'city', 'state', 'zipcode', 'sex', 'age', 'drivers_license_state', 'drivers_license_class', 'safety_equipment', 'airbag_deployed', 'ejection', 'injury_classification', 'driver_action', 'driver_vision', 'physical_condition', 'pedpedal_action', 'pedpedal_visibility', 'bac_result', 'bac_result_value', 'cell_phone_use'])) c
    ON c.dataset_name = d.dataset_name
)
SELECT f.dataset_key, f.field_name, min(f.run_date) AS first_run_date, count(*) AS records,
       bool_or(d.field_name IS NOT NULL) AS declared
FROM fields f LEFT JOIN declared d ON d.dataset_key = f.dataset_key AND d.field_name = f.field_name
GROUP BY f.dataset_key, f.field_name
