WITH street_crashes AS (
  SELECT street_name, crash_record_id, max(t) AS crash_time, bool_or(severe) AS severe FROM (
    SELECT *, CASE WHEN regexp_matches(crash_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$') THEN try_cast(crash_date AS TIMESTAMP) END AS t,
           coalesce(regexp_full_match(injuries_fatal, '(?i)\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*') AND try_cast(injuries_fatal AS DOUBLE) > 0, false) OR coalesce(regexp_full_match(injuries_incapacitating, '(?i)\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*') AND try_cast(injuries_incapacitating AS DOUBLE) > 0, false) AS severe
    FROM crashes_data)
  WHERE crash_record_id IS NOT NULL AND street_name IS NOT NULL AND t IS NOT NULL GROUP BY ALL
), flagged AS (
  SELECT *, coalesce(crash_time - lag(crash_time) OVER (PARTITION BY street_name ORDER BY crash_time) > INTERVAL 30 MINUTES, true) AS begins
  FROM street_crashes
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY street_name ORDER BY crash_time, begins DESC, crash_record_id ROWS UNBOUNDED PRECEDING) AS episode FROM flagged
)
SELECT street_name, min(crash_time) AS started, max(crash_time) AS ended, count(*) AS crashes, count(*) FILTER (severe) AS severe_crashes
FROM numbered GROUP BY street_name, episode HAVING count(*) > 1
