WITH counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
records AS (
  SELECT f.run_mode, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN counted USING (page_id)
),
streamed AS (SELECT r->>'crash_record_id' AS crash_record_id, r->>'crash_date' AS crash_date, r->>'posted_speed_limit' AS posted_speed_limit, r->>'traffic_control_device' AS traffic_control_device, r->>'lighting_condition' AS lighting_condition, r->>'first_crash_type' AS first_crash_type, r->>'trafficway_type' AS trafficway_type, r->>'alignment' AS alignment, r->>'roadway_surface_cond' AS roadway_surface_cond, r->>'road_defect' AS road_defect, r->>'crash_type' AS crash_type, r->>'hit_and_run_i' AS hit_and_run_i, r->>'weather_condition' AS weather_condition, r->>'damage' AS damage, r->>'prim_contributory_cause' AS prim_contributory_cause, r->>'sec_contributory_cause' AS sec_contributory_cause, r->>'dooring_i' AS dooring_i, r->>'num_units' AS num_units, r->>'most_severe_injury' AS most_severe_injury, r->>'injuries_total' AS injuries_total, r->>'injuries_fatal' AS injuries_fatal, r->>'injuries_incapacitating' AS injuries_incapacitating, r->>'injuries_non_incapacitating' AS injuries_non_incapacitating, r->>'injuries_reported_not_evident' AS injuries_reported_not_evident, r->>'crash_hour' AS crash_hour, r->>'crash_day_of_week' AS crash_day_of_week, r->>'crash_month' AS crash_month, r->>'date_police_notified' AS date_police_notified, r->>'street_no' AS street_no, r->>'street_direction' AS street_direction, r->>'street_name' AS street_name, r->>'latitude' AS latitude, r->>'longitude' AS longitude, r->>'location' AS location FROM records),
stg_crashes AS (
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
  FROM streamed
)

SELECT prim_contributory_cause,
       CASE WHEN prim_contributory_cause IS NOT NULL THEN round(((sum(injuries_incapacitating))::DOUBLE / NULLIF((sum(injuries_total))::DOUBLE, 0) * 100) * 100) / 100 END AS severity_ratio
FROM stg_crashes
WHERE injuries_incapacitating IS NOT NULL AND NOT isnan(injuries_incapacitating) 
GROUP BY prim_contributory_cause
