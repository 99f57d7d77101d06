WITH placed AS (
  SELECT crash_record_id,
         CAST(floor(CAST(latitude AS DECIMAL(30, 20)) * 100) AS BIGINT) AS lat_cell,
         CAST(floor(CAST(longitude AS DECIMAL(30, 20)) * 100) AS BIGINT) AS lon_cell,
         coalesce(TRY_CAST(injuries_fatal AS DOUBLE) > 0 AND NOT isnan(TRY_CAST(injuries_fatal AS DOUBLE)), false)
         OR coalesce(TRY_CAST(injuries_incapacitating AS DOUBLE) > 0 AND NOT isnan(TRY_CAST(injuries_incapacitating AS DOUBLE)), false) AS severe
  FROM (
    SELECT * FROM crashes_data
    WHERE crash_record_id IS NOT NULL
      AND regexp_full_match(latitude, '[+-]?[0-9]+([.][0-9]+)?')
      AND regexp_full_match(longitude, '[+-]?[0-9]+([.][0-9]+)?')
  )
), cells AS (
  SELECT lat_cell, lon_cell, count(DISTINCT crash_record_id) AS crashes,
         count(DISTINCT CASE WHEN severe THEN crash_record_id END) AS severe_crashes
  FROM placed GROUP BY ALL
)
SELECT c.lat_cell, c.lon_cell, any_value(c.crashes) AS crashes, any_value(c.severe_crashes) AS severe_crashes,
       CAST(sum(n.crashes) AS BIGINT) AS nearby_crashes
FROM cells c JOIN cells n ON abs(c.lat_cell - n.lat_cell) <= 1 AND abs(c.lon_cell - n.lon_cell) <= 1
GROUP BY c.lat_cell, c.lon_cell
ORDER BY nearby_crashes DESC, lat_cell, lon_cell
