SELECT file_id, count(*) AS lines_read, count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict NOT IN ('blank', 'valid')) AS rejected, count(ts_ms) AS valid,
       count(ts_ms) FILTER (occurrence > 1) AS repeated, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(*) FILTER (delay > 0) AS late, coalesce(max(delay), 0) AS max_delay_ms
FROM (SELECT file_id, verdict, ts_ms, max(ts_ms) OVER (PARTITION BY file_id ORDER BY line_no) - ts_ms AS delay,
             row_number() OVER (PARTITION BY file_id, l.line) AS occurrence
      FROM log_lines l LEFT JOIN log_records USING (file_id, line_no))
GROUP BY file_id
