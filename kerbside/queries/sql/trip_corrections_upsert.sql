SELECT * FROM corrected_trips
