WITH RECURSIVE answers AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
              CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END AS n
  FROM api_responses
), requests AS (
  SELECT dataset_key, run_date, page_limit, page_offset,
         min(response_id) FILTER (n IS NOT NULL) AS used,
         arg_min(n, response_id) FILTER (n IS NOT NULL) AS records
  FROM answers GROUP BY ALL
), made AS (
  SELECT * FROM requests WHERE page_offset = 0
  UNION ALL
  SELECT r.* FROM made m JOIN requests r
    ON r.dataset_key = m.dataset_key AND r.run_date = m.run_date AND r.page_limit = m.page_limit
   AND r.page_offset = m.page_offset + m.page_limit
  WHERE m.records > 0
), extracts AS (
  SELECT dataset_key, run_date, max(page_limit) AS page_limit,
         lag(run_date) OVER (PARTITION BY dataset_key ORDER BY run_date) AS previous_date
  FROM made WHERE records = 0 GROUP BY dataset_key, run_date
), records AS (
  SELECT dataset_key, run_date, page_offset, unnest(json_extract(body, '$[*]')) AS r,
         unnest(range(json_array_length(body)::BIGINT)) AS place
  FROM api_responses a JOIN made m USING (dataset_key, run_date, page_limit, page_offset)
  JOIN extracts USING (dataset_key, run_date, page_limit)
  WHERE a.response_id = m.used AND m.records > 0
), fields AS (
  SELECT dataset_key, run_date, page_offset, place, r->>key_column AS record_key, drop_columns, r, unnest(json_keys(r)) AS k
  FROM records JOIN datasets USING (dataset_key)
), texts AS (
  SELECT dataset_key, run_date, page_offset, place, record_key,
         list({'k': k, 'v': r->>k} ORDER BY k) FILTER (r->>k IS NOT NULL AND NOT list_contains(drop_columns, k)) AS record
  FROM fields WHERE record_key IS NOT NULL GROUP BY ALL
), last AS (
  SELECT * FROM texts
  QUALIFY row_number() OVER (PARTITION BY dataset_key, run_date, record_key ORDER BY page_offset DESC, place DESC) = 1
), later AS (
  SELECT l.*, e.previous_date FROM last l JOIN extracts e USING (dataset_key, run_date) WHERE e.previous_date IS NOT NULL
), earlier AS (
  SELECT l.dataset_key, e.run_date, l.record_key, l.record
  FROM last l JOIN extracts e ON e.dataset_key = l.dataset_key AND e.previous_date = l.run_date
)
SELECT dataset_key, run_date, record_key,
       CASE WHEN e.record IS NULL THEN 'added' WHEN l.record IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM later l FULL JOIN earlier e USING (dataset_key, run_date, record_key)
WHERE l.record IS DISTINCT FROM e.record
