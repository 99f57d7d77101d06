WITH crash_counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
crash_records AS (
  SELECT f.run_mode, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN crash_counted USING (page_id)
)
,
people_counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'people')
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
people_records AS (
  SELECT f.run_mode, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN people_counted USING (page_id)
)
SELECT 'crashes' AS dataset_name, run_mode, run_date, count(*) AS records FROM crash_records GROUP BY run_mode, run_date
UNION ALL
SELECT 'people' AS dataset_name, run_mode, run_date, count(*) AS records FROM people_records GROUP BY run_mode, run_date
