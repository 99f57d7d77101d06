SELECT * FROM crashes_data
