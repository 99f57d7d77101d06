WITH crashes_pages AS (
  SELECT min(page_id) AS page_id FROM report_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
), crashes AS (
  SELECT run_mode, run_date, page_offset, unnest(json_extract(body, '$[*]')) AS r, unnest(range(json_array_length(body)::BIGINT)) AS place
  FROM report_pages JOIN crashes_pages USING (page_id)
), last AS (
  SELECT r->>'crash_record_id' AS crash_record_id, r->>'crash_date' AS crash_date, r->>'latitude' AS latitude, r->>'longitude' AS longitude, r->>'first_crash_type' AS first_crash_type, r->>'weather_condition' AS weather_condition, r->>'lighting_condition' AS lighting_condition, r->>'trafficway_type' AS trafficway_type, r->>'prim_contributory_cause' AS prim_contributory_cause FROM crashes WHERE r->>'crash_record_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r->>'crash_record_id' ORDER BY run_date DESC, page_offset DESC, place DESC) = 1
), placed AS (
  SELECT *, try_cast(crash_date AS TIMESTAMP) AS t, latitude::DECIMAL(38, 18) AS lat, longitude::DECIMAL(38, 18) AS lon FROM last
  WHERE regexp_matches(crash_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$') AND regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT a.crash_record_id AS first_key, b.crash_record_id AS second_key, coalesce((a.first_crash_type = b.first_crash_type)::INTEGER, 0) + coalesce((a.weather_condition = b.weather_condition)::INTEGER, 0) + coalesce((a.lighting_condition = b.lighting_condition)::INTEGER, 0) + coalesce((a.trafficway_type = b.trafficway_type)::INTEGER, 0) + coalesce((a.prim_contributory_cause = b.prim_contributory_cause)::INTEGER, 0) AS agreeing
FROM placed a JOIN placed b ON a.crash_record_id < b.crash_record_id
WHERE b.t BETWEEN a.t - INTERVAL 15 MINUTES AND a.t + INTERVAL 15 MINUTES
  AND abs(a.lat - b.lat) <= 0.0005 AND abs(a.lon - b.lon) <= 0.0005 AND coalesce((a.first_crash_type = b.first_crash_type)::INTEGER, 0) + coalesce((a.weather_condition = b.weather_condition)::INTEGER, 0) + coalesce((a.lighting_condition = b.lighting_condition)::INTEGER, 0) + coalesce((a.trafficway_type = b.trafficway_type)::INTEGER, 0) + coalesce((a.prim_contributory_cause = b.prim_contributory_cause)::INTEGER, 0) >= 4
