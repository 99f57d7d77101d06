WITH crashes_pages AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
), crashes AS (
  SELECT run_mode, run_date, page_offset, unnest(json_extract(body, '$[*]')) AS r, unnest(range(json_array_length(body)::BIGINT)) AS place
  FROM feed_pages JOIN crashes_pages USING (page_id)
), last AS (
  SELECT r->>'crash_record_id' AS crash_record_id, r->>'crash_date' AS crash_date, r->>'posted_speed_limit' AS posted_speed_limit, r->>'traffic_control_device' AS traffic_control_device, r->>'lighting_condition' AS lighting_condition, r->>'first_crash_type' AS first_crash_type, r->>'trafficway_type' AS trafficway_type, r->>'alignment' AS alignment, r->>'roadway_surface_cond' AS roadway_surface_cond, r->>'road_defect' AS road_defect, r->>'crash_type' AS crash_type, r->>'hit_and_run_i' AS hit_and_run_i, r->>'weather_condition' AS weather_condition, r->>'damage' AS damage, r->>'prim_contributory_cause' AS prim_contributory_cause, r->>'sec_contributory_cause' AS sec_contributory_cause, r->>'dooring_i' AS dooring_i, r->>'num_units' AS num_units, r->>'most_severe_injury' AS most_severe_injury, r->>'injuries_total' AS injuries_total, r->>'injuries_fatal' AS injuries_fatal, r->>'injuries_incapacitating' AS injuries_incapacitating, r->>'injuries_non_incapacitating' AS injuries_non_incapacitating, r->>'injuries_reported_not_evident' AS injuries_reported_not_evident, r->>'crash_hour' AS crash_hour, r->>'crash_day_of_week' AS crash_day_of_week, r->>'crash_month' AS crash_month, r->>'date_police_notified' AS date_police_notified, r->>'street_no' AS street_no, r->>'street_direction' AS street_direction, r->>'street_name' AS street_name, r->>'latitude' AS latitude, r->>'longitude' AS longitude, r->>'location' AS location, run_date FROM crashes WHERE r->>'crash_record_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r->>'crash_record_id', run_date ORDER BY run_mode = 'daily' DESC, page_offset DESC, place DESC) = 1
), compared AS (
  SELECT *, row(crash_record_id, crash_date, posted_speed_limit, traffic_control_device, lighting_condition, first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type, hit_and_run_i, weather_condition, damage, prim_contributory_cause, sec_contributory_cause, dooring_i, num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating, injuries_reported_not_evident, crash_hour, crash_day_of_week, crash_month, date_police_notified, street_no, street_direction, street_name, latitude, longitude, location) IS DISTINCT FROM lag(row(crash_record_id, crash_date, posted_speed_limit, traffic_control_device, lighting_condition, first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type, hit_and_run_i, weather_condition, damage, prim_contributory_cause, sec_contributory_cause, dooring_i, num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating, injuries_reported_not_evident, crash_hour, crash_day_of_week, crash_month, date_police_notified, street_no, street_direction, street_name, latitude, longitude, location)) OVER (PARTITION BY crash_record_id ORDER BY run_date) AS begins FROM last
)
SELECT crash_record_id, crash_date, posted_speed_limit, traffic_control_device, lighting_condition, first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type, hit_and_run_i, weather_condition, damage, prim_contributory_cause, sec_contributory_cause, dooring_i, num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating, injuries_reported_not_evident, crash_hour, crash_day_of_week, crash_month, date_police_notified, street_no, street_direction, street_name, latitude, longitude, location,
       row_number() OVER w::INTEGER AS version, run_date AS valid_from, lead(run_date) OVER w AS valid_to
FROM compared WHERE begins WINDOW w AS (PARTITION BY crash_record_id ORDER BY run_date)
