WITH unseen AS (
    SELECT numproxy, 'login', login FROM unstored_records ANTI JOIN dim_login USING (login)
    UNION SELECT numproxy, 'ip', ipaddress FROM unstored_records ANTI JOIN dim_ip USING (ipaddress)
    UNION SELECT numproxy, 'status', httpstatus FROM unstored_records ANTI JOIN dim_status USING (httpstatus)
), additions AS (
    SELECT numproxy, count(*) AS n, sum(sizeinbytes)::BIGINT AS bytes FROM unstored_records GROUP BY numproxy
)
SELECT numproxy, count(*) AS lines_read,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict NOT IN ('blank', 'valid')) AS rejected,
       count(*) FILTER (verdict = 'valid') - coalesce(n, 0) AS skipped,
       coalesce(n, 0) AS added, coalesce(bytes, 0) AS added_bytes, coalesce(members, 0) AS unseen_names
FROM log_lines
LEFT JOIN additions USING (numproxy)
LEFT JOIN (SELECT numproxy, count(*) AS members FROM unseen GROUP BY numproxy) USING (numproxy)
GROUP BY numproxy, n, bytes, members
