WITH street_crashes AS (
  SELECT street_name, crash_record_id, max(t) AS crash_time, bool_or(severe) AS severe FROM (
    SELECT *, CASE WHEN regexp_matches(crash_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$') THEN try_cast(crash_date AS TIMESTAMP) END AS t,
           coalesce(regexp_full_match(injuries_fatal, '(?i)\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*') AND try_cast(injuries_fatal AS DOUBLE) > 0, false) OR coalesce(regexp_full_match(injuries_incapacitating, '(?i)\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*') AND try_cast(injuries_incapacitating AS DOUBLE) > 0, false) AS severe
    FROM crashes_data)
  WHERE crash_record_id IS NOT NULL AND street_name IS NOT NULL AND t IS NOT NULL GROUP BY ALL
)
SELECT a.crash_record_id, a.street_name, a.crash_time, count(b.crash_record_id) AS crashes_before, count(*) FILTER (b.severe) AS severe_before
FROM street_crashes a LEFT JOIN street_crashes b
  ON b.street_name = a.street_name AND b.crash_time < a.crash_time AND b.crash_time >= a.crash_time - INTERVAL 28 DAYS
GROUP BY ALL
