SELECT *, trim(raw_line, ' ' || chr(9) || chr(13)) AS line, string_split(line, ',') AS parts FROM file_lines
