WITH staged AS (
  SELECT prim_contributory_cause, weather_condition, lighting_condition, roadway_surface_cond, coalesce(regexp_full_match(injuries_fatal, '(?i)\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*') AND try_cast(injuries_fatal AS DOUBLE) > 0, false) OR coalesce(regexp_full_match(injuries_incapacitating, '(?i)\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*') AND try_cast(injuries_incapacitating AS DOUBLE) > 0, false) AS severe FROM crashes_data
), singles AS (
  SELECT name, value, count(*) AS n FROM (UNPIVOT staged ON prim_contributory_cause, weather_condition, lighting_condition, roadway_surface_cond INTO NAME name VALUE value) GROUP BY ALL
), sets AS (
  SELECT prim_contributory_cause, weather_condition, lighting_condition, roadway_surface_cond, count(*) AS crashes, count(*) FILTER (severe) AS n_severe, grouping(prim_contributory_cause, weather_condition, lighting_condition, roadway_surface_cond) AS open
  FROM staged GROUP BY CUBE (prim_contributory_cause, weather_condition, lighting_condition, roadway_surface_cond)
), total AS (SELECT count(*) AS n FROM staged)
SELECT prim_contributory_cause, weather_condition, lighting_condition, roadway_surface_cond, crashes,
       crashes / n / (coalesce((SELECT s.n FROM singles s WHERE s.name = 'prim_contributory_cause' AND s.value = sets.prim_contributory_cause) / n, 1) * coalesce((SELECT s.n FROM singles s WHERE s.name = 'weather_condition' AND s.value = sets.weather_condition) / n, 1) * coalesce((SELECT s.n FROM singles s WHERE s.name = 'lighting_condition' AND s.value = sets.lighting_condition) / n, 1) * coalesce((SELECT s.n FROM singles s WHERE s.name = 'roadway_surface_cond' AND s.value = sets.roadway_surface_cond) / n, 1)) AS lift,
       n_severe / crashes * 100 AS severe_ratio
FROM sets, total
WHERE crashes * 100 >= n AND bit_count(open::INTEGER) <= 2
  AND (prim_contributory_cause IS NOT NULL) = (open & 8 = 0) AND (weather_condition IS NOT NULL) = (open & 4 = 0) AND (lighting_condition IS NOT NULL) = (open & 2 = 0) AND (roadway_surface_cond IS NOT NULL) = (open & 1 = 0)
