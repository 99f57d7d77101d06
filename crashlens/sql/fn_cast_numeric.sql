SELECT crash_record_id, TRY_CAST(posted_speed_limit AS DECIMAL(38,9)) AS speed, TRY_CAST(num_units AS DECIMAL(38,9)) AS units FROM crashes_data
