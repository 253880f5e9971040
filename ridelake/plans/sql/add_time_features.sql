-- Hour and weekday name of every raw line.
SELECT source_file, line_no, hour, weekday_name FROM raw_lines
