WITH content AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT numproxy, file_id, line FROM log_records)
)
SELECT numproxy, a.file_id AS file_a, b.file_id AS file_b, a.size AS lines_a, b.size AS lines_b,
       count(*) AS shared_lines,
       CASE WHEN count(*) = a.size AND count(*) = b.size THEN 'same'
            WHEN count(*) IN (a.size, b.size) THEN 'contained' ELSE 'overlap' END AS relation
FROM content a JOIN content b USING (numproxy, line)
WHERE a.file_id < b.file_id
GROUP BY numproxy, a.file_id, b.file_id, a.size, b.size
