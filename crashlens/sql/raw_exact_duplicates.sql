SELECT crash_record_id, crash_date, count(*) AS copies FROM crashes_data
GROUP BY crash_record_id, crash_date, posted_speed_limit, traffic_control_device, lighting_condition, first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type, hit_and_run_i, weather_condition, damage, prim_contributory_cause, sec_contributory_cause, dooring_i, num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating, injuries_reported_not_evident, crash_hour, crash_day_of_week, crash_month, date_police_notified, street_no, street_direction, street_name, latitude, longitude, location HAVING count(*) > 1
