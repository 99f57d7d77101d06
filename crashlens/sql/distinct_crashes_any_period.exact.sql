WITH crashes_pages AS (
  SELECT min(page_id) AS page_id FROM report_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
), crashes AS (
  SELECT run_mode, run_date, page_offset, unnest(json_extract(body, '$[*]')) AS r, unnest(range(json_array_length(body)::BIGINT)) AS place
  FROM report_pages JOIN crashes_pages USING (page_id)
), sent AS (
  SELECT DISTINCT run_date, r->>'crash_record_id' AS k FROM crashes WHERE r->>'crash_record_id' IS NOT NULL
), days AS (SELECT DISTINCT run_date FROM sent)
SELECT a.run_date AS from_date, b.run_date AS to_date, count(DISTINCT k)::DOUBLE AS distinct_crashes
FROM days a JOIN days b ON a.run_date <= b.run_date JOIN sent s ON s.run_date BETWEEN a.run_date AND b.run_date
GROUP BY ALL
