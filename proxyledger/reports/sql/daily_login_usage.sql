WITH days AS (
    SELECT login, utc_day, count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes,
           count(DISTINCT ts_ms // 60000) AS active_minutes, count(DISTINCT host) AS hosts
    FROM named_requests GROUP BY ALL
)
SELECT *, (SELECT sum(e.total_bytes)::BIGINT FROM days e
           WHERE e.login IS NOT DISTINCT FROM d.login AND e.utc_day BETWEEN d.utc_day - 6 AND d.utc_day) AS bytes_7d
FROM days d
