SELECT numproxy, file_id || '.log' AS file_name, file_line, regexp_replace(line, '\r$', '') AS line, verdict AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS file_line FROM log_lines)
WHERE verdict NOT IN ('blank', 'valid')
