WITH stored AS (
    SELECT ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime,
           count(*) AS stored_copies
    FROM named_requests GROUP BY ALL
), additions AS (
    SELECT batch_no, numproxy, sum(greatest(copies - greatest(stored_copies, earlier_copies, 0), 0))::BIGINT AS n
    FROM delivered_copies NATURAL LEFT JOIN stored LEFT JOIN stored_marks USING (numproxy)
    WHERE ts_ms >= greatest(mark_ms, earlier_ms, 0)
    GROUP BY ALL
)
SELECT batch_no, numproxy, count(*) AS lines_read,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict NOT IN ('blank', 'valid')) AS rejected,
       count(*) FILTER (verdict = 'valid') - coalesce(n, 0) AS skipped,
       coalesce(n, 0) AS added,
       count(*) || ' entries read, of which new ' || coalesce(n, 0) || ' added' AS message
FROM log_lines LEFT JOIN additions USING (batch_no, numproxy)
GROUP BY batch_no, numproxy, n
