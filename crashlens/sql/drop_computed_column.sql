WITH counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
records AS (
  SELECT f.page_offset, f.run_mode, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN counted USING (page_id)
)
SELECT r->>'crash_record_id' AS crash_record_id, r->>'crash_date' AS crash_date, r->>'posted_speed_limit' AS posted_speed_limit, r->>'traffic_control_device' AS traffic_control_device, r->>'lighting_condition' AS lighting_condition, r->>'first_crash_type' AS first_crash_type, r->>'trafficway_type' AS trafficway_type, r->>'alignment' AS alignment, r->>'roadway_surface_cond' AS roadway_surface_cond, r->>'road_defect' AS road_defect, r->>'crash_type' AS crash_type, r->>'hit_and_run_i' AS hit_and_run_i, r->>'weather_condition' AS weather_condition, r->>'damage' AS damage, r->>'prim_contributory_cause' AS prim_contributory_cause, r->>'sec_contributory_cause' AS sec_contributory_cause, r->>'dooring_i' AS dooring_i, r->>'num_units' AS num_units, r->>'most_severe_injury' AS most_severe_injury, r->>'injuries_total' AS injuries_total, r->>'injuries_fatal' AS injuries_fatal, r->>'injuries_incapacitating' AS injuries_incapacitating, r->>'injuries_non_incapacitating' AS injuries_non_incapacitating, r->>'injuries_reported_not_evident' AS injuries_reported_not_evident, r->>'crash_hour' AS crash_hour, r->>'crash_day_of_week' AS crash_day_of_week, r->>'crash_month' AS crash_month, r->>'date_police_notified' AS date_police_notified, r->>'street_no' AS street_no, r->>'street_direction' AS street_direction, r->>'street_name' AS street_name, r->>'latitude' AS latitude, r->>'longitude' AS longitude, r->>'location' AS location, page_offset, run_mode, run_date FROM records
