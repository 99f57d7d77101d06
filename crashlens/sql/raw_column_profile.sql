SELECT 'crash_record_id' AS column_name, count(*) AS rows, count(*) - count(crash_record_id) AS nulls, count(DISTINCT crash_record_id) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'crash_date' AS column_name, count(*) AS rows, count(*) - count(crash_date) AS nulls, count(DISTINCT crash_date) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'posted_speed_limit' AS column_name, count(*) AS rows, count(*) - count(posted_speed_limit) AS nulls, count(DISTINCT posted_speed_limit) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'traffic_control_device' AS column_name, count(*) AS rows, count(*) - count(traffic_control_device) AS nulls, count(DISTINCT traffic_control_device) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'lighting_condition' AS column_name, count(*) AS rows, count(*) - count(lighting_condition) AS nulls, count(DISTINCT lighting_condition) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'first_crash_type' AS column_name, count(*) AS rows, count(*) - count(first_crash_type) AS nulls, count(DISTINCT first_crash_type) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'trafficway_type' AS column_name, count(*) AS rows, count(*) - count(trafficway_type) AS nulls, count(DISTINCT trafficway_type) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'alignment' AS column_name, count(*) AS rows, count(*) - count(alignment) AS nulls, count(DISTINCT alignment) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'roadway_surface_cond' AS column_name, count(*) AS rows, count(*) - count(roadway_surface_cond) AS nulls, count(DISTINCT roadway_surface_cond) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'road_defect' AS column_name, count(*) AS rows, count(*) - count(road_defect) AS nulls, count(DISTINCT road_defect) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'crash_type' AS column_name, count(*) AS rows, count(*) - count(crash_type) AS nulls, count(DISTINCT crash_type) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'hit_and_run_i' AS column_name, count(*) AS rows, count(*) - count(hit_and_run_i) AS nulls, count(DISTINCT hit_and_run_i) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'weather_condition' AS column_name, count(*) AS rows, count(*) - count(weather_condition) AS nulls, count(DISTINCT weather_condition) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'damage' AS column_name, count(*) AS rows, count(*) - count(damage) AS nulls, count(DISTINCT damage) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'prim_contributory_cause' AS column_name, count(*) AS rows, count(*) - count(prim_contributory_cause) AS nulls, count(DISTINCT prim_contributory_cause) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'sec_contributory_cause' AS column_name, count(*) AS rows, count(*) - count(sec_contributory_cause) AS nulls, count(DISTINCT sec_contributory_cause) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'dooring_i' AS column_name, count(*) AS rows, count(*) - count(dooring_i) AS nulls, count(DISTINCT dooring_i) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'num_units' AS column_name, count(*) AS rows, count(*) - count(num_units) AS nulls, count(DISTINCT num_units) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'most_severe_injury' AS column_name, count(*) AS rows, count(*) - count(most_severe_injury) AS nulls, count(DISTINCT most_severe_injury) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'injuries_total' AS column_name, count(*) AS rows, count(*) - count(injuries_total) AS nulls, count(DISTINCT injuries_total) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'injuries_fatal' AS column_name, count(*) AS rows, count(*) - count(injuries_fatal) AS nulls, count(DISTINCT injuries_fatal) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'injuries_incapacitating' AS column_name, count(*) AS rows, count(*) - count(injuries_incapacitating) AS nulls, count(DISTINCT injuries_incapacitating) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'injuries_non_incapacitating' AS column_name, count(*) AS rows, count(*) - count(injuries_non_incapacitating) AS nulls, count(DISTINCT injuries_non_incapacitating) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'injuries_reported_not_evident' AS column_name, count(*) AS rows, count(*) - count(injuries_reported_not_evident) AS nulls, count(DISTINCT injuries_reported_not_evident) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'crash_hour' AS column_name, count(*) AS rows, count(*) - count(crash_hour) AS nulls, count(DISTINCT crash_hour) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'crash_day_of_week' AS column_name, count(*) AS rows, count(*) - count(crash_day_of_week) AS nulls, count(DISTINCT crash_day_of_week) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'crash_month' AS column_name, count(*) AS rows, count(*) - count(crash_month) AS nulls, count(DISTINCT crash_month) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'date_police_notified' AS column_name, count(*) AS rows, count(*) - count(date_police_notified) AS nulls, count(DISTINCT date_police_notified) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'street_no' AS column_name, count(*) AS rows, count(*) - count(street_no) AS nulls, count(DISTINCT street_no) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'street_direction' AS column_name, count(*) AS rows, count(*) - count(street_direction) AS nulls, count(DISTINCT street_direction) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'street_name' AS column_name, count(*) AS rows, count(*) - count(street_name) AS nulls, count(DISTINCT street_name) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS rows, count(*) - count(latitude) AS nulls, count(DISTINCT latitude) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS rows, count(*) - count(longitude) AS nulls, count(DISTINCT longitude) AS distinct_values FROM crashes_data
UNION ALL
SELECT 'location' AS column_name, count(*) AS rows, count(*) - count(location) AS nulls, count(DISTINCT location) AS distinct_values FROM crashes_data
