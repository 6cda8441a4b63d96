-- Each weather delivery with its lines, and those of them that have the wrong width.
SELECT delivery_id, file_name, landed_at,
    list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines,
    len(lines[2:]) AS data_rows,
    len(list_filter(lines[2:], lambda line: len(string_split(line, ',')) <> 14)) AS bad_rows
FROM weather_files
