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
), versions AS (
  SELECT r->>'crash_record_id' AS crash_record_id, run_date AS known_since, r->>'prim_contributory_cause' AS prim_contributory_cause, r->>'most_severe_injury' AS most_severe_injury, r->>'injuries_total' AS injuries_total, r->>'damage' AS damage
  FROM crashes QUALIFY row_number() OVER (PARTITION BY r->>'crash_record_id', run_date ORDER BY page_offset DESC, place DESC) = 1
), persons AS (
  SELECT r->>'person_id' AS person_id, r->>'crash_record_id' AS crash_record_id, run_date FROM people
)
SELECT person_id, p.crash_record_id, run_date, known_since, prim_contributory_cause, most_severe_injury, injuries_total, damage
FROM persons p ASOF LEFT JOIN versions v ON p.crash_record_id = v.crash_record_id AND p.run_date >= v.known_since
