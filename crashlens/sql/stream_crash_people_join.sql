WITH crashes_pages AS (
  SELECT min(page_id) AS page_id FROM report_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
), crashes AS (
  SELECT run_mode, run_date, page_offset, unnest(json_extract(body, '$[*]')) AS r, unnest(range(json_array_length(body)::BIGINT)) AS place
  FROM report_pages JOIN crashes_pages USING (page_id)
), people_pages AS (
  SELECT min(page_id) AS page_id FROM report_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'people')
  GROUP BY dataset_key, run_mode, run_date, page_offset
), people AS (
  SELECT run_mode, run_date, page_offset, unnest(json_extract(body, '$[*]')) AS r, unnest(range(json_array_length(body)::BIGINT)) AS place
  FROM report_pages JOIN people_pages USING (page_id)
)
SELECT c.r->>'crash_record_id' AS crash_record_id, p.r->>'person_id' AS person_id, p.r->>'person_type' AS person_type, p.r->>'injury_classification' AS injury_classification,
       c.r->>'prim_contributory_cause' AS prim_contributory_cause, c.r->>'most_severe_injury' AS most_severe_injury, c.run_date AS crash_run_date, p.run_date AS person_run_date
FROM crashes c JOIN people p ON c.r->>'crash_record_id' = p.r->>'crash_record_id' AND abs(c.run_date - p.run_date) <= 7
