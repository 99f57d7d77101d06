SELECT dataset_key, run_date,
       CAST(run_date - INTERVAL 1 DAY AS TIMESTAMP) AS cutoff,
       strftime(CAST(run_date - INTERVAL 1 DAY AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.000') AS cutoff_text
FROM (SELECT DISTINCT dataset_key, run_date FROM feed_pages WHERE run_mode = 'daily')
