SELECT CAST(row_number() OVER (ORDER BY people DESC, crash_record_id ASC) AS INTEGER) AS rank, crash_record_id, people
FROM (SELECT crash_record_id, count(*) AS people FROM people_data WHERE crash_record_id IS NOT NULL GROUP BY 1)
ORDER BY people DESC, crash_record_id ASC LIMIT 10
