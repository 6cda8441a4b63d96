-- The raw row that stands for each trip.
SELECT * FROM judged_trips WHERE preference = 1
