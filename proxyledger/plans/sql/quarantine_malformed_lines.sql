SELECT file_id, line_no, numproxy, line, verdict AS reason
FROM log_lines
WHERE verdict NOT IN ('blank', 'valid')
