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
)
SELECT a.response_id AS page_id, a.dataset_key, 'bulk' AS run_mode, a.run_date, a.page_offset, a.page_limit,
       a.fetched_at, a.http_status, a.body
FROM api_responses a JOIN made m USING (dataset_key, run_date, page_limit, page_offset)
WHERE m.used IS NULL OR a.response_id <= m.used
