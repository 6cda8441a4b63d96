SELECT delivery_id, file_name, data_rows, bad_rows FROM delivery_lines WHERE bad_rows > 0
