SELECT p.person_id, p.crash_record_id FROM people_data p
WHERE p.crash_record_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM crashes_data c WHERE c.crash_record_id = p.crash_record_id)
