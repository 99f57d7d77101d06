SELECT person_id, age, CASE WHEN TRY_CAST(age AS DOUBLE) IS NULL OR isnan(TRY_CAST(age AS DOUBLE)) OR TRY_CAST(age AS DOUBLE) < 0 THEN NULL WHEN TRY_CAST(age AS DOUBLE) < 13 THEN 'child' WHEN TRY_CAST(age AS DOUBLE) < 20 THEN 'teen' WHEN TRY_CAST(age AS DOUBLE) < 40 THEN 'young adult' WHEN TRY_CAST(age AS DOUBLE) < 65 THEN 'old adult' ELSE 'eldery' END AS age_group FROM people_data
