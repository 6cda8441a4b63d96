SELECT * FROM extracted_hours
