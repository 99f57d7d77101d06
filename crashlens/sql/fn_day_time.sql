SELECT crash_record_id, crash_hour, CASE WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 4 THEN 'midnight' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 9 THEN 'early morning' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 12 THEN 'morning' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 15 THEN 'afternoon' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 19 THEN 'evening' WHEN TRY_CAST(crash_hour AS DECIMAL(38,9)) < 24 THEN 'night' END AS day_time FROM crashes_data
