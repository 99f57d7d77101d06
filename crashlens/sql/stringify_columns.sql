SELECT CAST(page_id AS VARCHAR) AS page_id, dataset_key, run_mode, strftime(run_date, '%Y-%m-%d') AS run_date,
       CAST(page_offset AS VARCHAR) AS page_offset, CAST(page_limit AS VARCHAR) AS page_limit,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS fetched_at, CAST(http_status AS VARCHAR) AS http_status, body
FROM feed_pages
