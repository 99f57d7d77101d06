SELECT person_id, cell_phone_use, CASE WHEN cell_phone_use = 'Y' THEN TRUE WHEN cell_phone_use = 'N' THEN FALSE END AS flag FROM people_data
