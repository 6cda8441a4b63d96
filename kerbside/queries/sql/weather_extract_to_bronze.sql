SELECT latitude, longitude, month_text, count(*) AS hours,
    count(temperature_2m) AS hours_with_temperature
FROM extracted_hours
GROUP BY ALL
