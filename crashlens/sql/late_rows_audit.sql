WITH counted AS (
  SELECT min(page_id) AS page_id FROM feed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AND dataset_key = (SELECT dataset_key FROM datasets WHERE dataset_name = 'crashes')
  GROUP BY dataset_key, run_mode, run_date, page_offset
),
records AS (
  SELECT f.run_mode, f.run_date, unnest(json_extract(f.body, '$[*]')) AS r
  FROM feed_pages f JOIN counted USING (page_id)
)
,
loads AS (
  SELECT run_mode, run_date, CASE WHEN regexp_full_match(r->>'crash_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?') THEN TRY_CAST(r->>'crash_date' AS TIMESTAMP) END AS crash_date FROM records
),
batches AS (
  SELECT run_mode, run_date, crash_date,
         CASE WHEN run_mode = 'bulk' THEN 0 ELSE 1000000 + (run_date - DATE '1970-01-01') END AS seq
  FROM loads
  WHERE run_mode = 'bulk' OR crash_date > CAST(run_date - INTERVAL 1 DAY AS TIMESTAMP)
),
maxima AS (SELECT seq, max(crash_date) AS batch_max FROM batches GROUP BY seq),
marks AS (
  SELECT seq, max(batch_max) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM maxima
)
SELECT b.run_mode, b.run_date, m.mark, count(*) AS batch_rows,
       count(*) FILTER (WHERE m.mark IS NOT NULL AND (b.crash_date IS NULL OR b.crash_date <= m.mark)) AS skipped_rows
FROM batches b JOIN marks m USING (seq)
GROUP BY b.run_mode, b.run_date, m.mark
