SELECT model, column_name, value, count(*) AS n
FROM (
  SELECT 'stg_crashes' AS model, 'hit_and_run_i' AS column_name, hit_and_run_i AS value
  FROM crashes_data WHERE hit_and_run_i NOT IN ('Y', 'N')
  UNION ALL
  SELECT 'stg_crashes', 'dooring_i', dooring_i
  FROM crashes_data WHERE dooring_i NOT IN ('Y', 'N')
  UNION ALL
  SELECT 'stg_people', 'sex', sex
  FROM people_data WHERE sex NOT IN ('M', 'F', 'X')
  UNION ALL
  SELECT 'stg_people', 'person_type', person_type
  FROM people_data
  WHERE person_type NOT IN ('DRIVER', 'PASSENGER', 'PEDESTRIAN', 'BICYCLE', 'NON-MOTOR VEHICLE', 'NON-CONTACT VEHICLE')
)
GROUP BY ALL
