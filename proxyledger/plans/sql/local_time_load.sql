-- Reads clock_change_log as access_log.
WITH clocks AS (
    SELECT *, timezone('Australia/Adelaide', timezone('UTC', epoch_ms(ts_ms))) AS clock FROM log_records
)
SELECT numproxy, clock::DATE AS local_day, 1 AS par,
       count(DISTINCT (hour(clock), site_key, login, ipaddress, httpstatus)) AS summary_rows,
       sum(sizeinbytes)::BIGINT AS total_bytes
FROM clocks GROUP BY ALL
UNION ALL
SELECT numproxy, clock::DATE, 2, count(DISTINCT (ts_ms // 1000, site)), sum(sizeinbytes)::BIGINT
FROM clocks GROUP BY ALL
