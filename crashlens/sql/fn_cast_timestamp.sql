SELECT crash_record_id, crash_date, CASE WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?') THEN TRY_CAST(crash_date AS TIMESTAMP) END AS parsed FROM crashes_data
