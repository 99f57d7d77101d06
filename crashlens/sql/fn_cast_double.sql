SELECT crash_record_id, TRY_CAST(injuries_incapacitating AS DOUBLE) AS incapacitating, TRY_CAST(injuries_total AS DOUBLE) AS total FROM crashes_data
