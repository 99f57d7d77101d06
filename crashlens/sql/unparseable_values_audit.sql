SELECT 'crashes_data' AS table_name, 'crash_date' AS column_name, count(*) FILTER (WHERE crash_date IS NOT NULL AND CASE WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?') THEN TRY_CAST(crash_date AS TIMESTAMP) END IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'posted_speed_limit' AS column_name, count(*) FILTER (WHERE posted_speed_limit IS NOT NULL AND TRY_CAST(posted_speed_limit AS DECIMAL(38,9)) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'num_units' AS column_name, count(*) FILTER (WHERE num_units IS NOT NULL AND TRY_CAST(num_units AS DECIMAL(38,9)) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'crash_hour' AS column_name, count(*) FILTER (WHERE crash_hour IS NOT NULL AND TRY_CAST(crash_hour AS DECIMAL(38,9)) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'crash_day_of_week' AS column_name, count(*) FILTER (WHERE crash_day_of_week IS NOT NULL AND TRY_CAST(crash_day_of_week AS DECIMAL(38,9)) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'crash_month' AS column_name, count(*) FILTER (WHERE crash_month IS NOT NULL AND TRY_CAST(crash_month AS DECIMAL(38,9)) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'injuries_total' AS column_name, count(*) FILTER (WHERE injuries_total IS NOT NULL AND TRY_CAST(injuries_total AS DOUBLE) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'injuries_fatal' AS column_name, count(*) FILTER (WHERE injuries_fatal IS NOT NULL AND TRY_CAST(injuries_fatal AS DOUBLE) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'injuries_incapacitating' AS column_name, count(*) FILTER (WHERE injuries_incapacitating IS NOT NULL AND TRY_CAST(injuries_incapacitating AS DOUBLE) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'crashes_data' AS table_name, 'injuries_non_incapacitating' AS column_name, count(*) FILTER (WHERE injuries_non_incapacitating IS NOT NULL AND TRY_CAST(injuries_non_incapacitating AS DOUBLE) IS NULL) AS bad_rows FROM crashes_data
UNION ALL
SELECT 'people_data' AS table_name, 'crash_date' AS column_name, count(*) FILTER (WHERE crash_date IS NOT NULL AND CASE WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?') THEN TRY_CAST(crash_date AS TIMESTAMP) END IS NULL) AS bad_rows FROM people_data
UNION ALL
SELECT 'people_data' AS table_name, 'seat_no' AS column_name, count(*) FILTER (WHERE seat_no IS NOT NULL AND TRY_CAST(seat_no AS DECIMAL(38,9)) IS NULL) AS bad_rows FROM people_data
UNION ALL
SELECT 'people_data' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NOT NULL AND TRY_CAST(age AS DOUBLE) IS NULL) AS bad_rows FROM people_data
UNION ALL
SELECT 'people_data' AS table_name, 'bac_result_value' AS column_name, count(*) FILTER (WHERE bac_result_value IS NOT NULL AND TRY_CAST(bac_result_value AS DOUBLE) IS NULL) AS bad_rows FROM people_data
