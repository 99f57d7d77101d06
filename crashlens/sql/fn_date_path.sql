SELECT r.dataset_key, r.run_mode, r.run_date, strftime(r.run_date, '%Y-%m-%d') AS run_day,
       d.archive_prefix || '/' || strftime(r.run_date, '%Y') || '/' || strftime(r.run_date, '%m') || '/'
         || strftime(r.run_date, '%d') || '.parquet' AS lake_key
FROM (SELECT DISTINCT dataset_key, run_mode, run_date FROM feed_pages) r
JOIN datasets d ON d.dataset_key = r.dataset_key
