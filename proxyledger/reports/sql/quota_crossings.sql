WITH charges AS (
    SELECT 'login' AS kind, login AS holder, utc_day, ts_ms, sizeinbytes FROM user_requests
    UNION ALL
    SELECT 'ip', ipaddress, utc_day, ts_ms, sizeinbytes FROM named_requests WHERE ipaddress IS NOT NULL
), crossings AS (
    SELECT kind, holder, utc_day, min(ts_ms) AS crossed_ms
    FROM (SELECT * FROM charges
          QUALIFY sum(sizeinbytes) OVER (PARTITION BY kind, holder, utc_day ORDER BY ts_ms) > 10000000)
    GROUP BY ALL
)
SELECT kind, holder, utc_day, crossed_ms, sum(sizeinbytes)::BIGINT AS total_bytes,
       count(*) FILTER (ts_ms > crossed_ms) AS requests_after,
       sum(if(ts_ms > crossed_ms, sizeinbytes, 0))::BIGINT AS bytes_after
FROM charges JOIN crossings USING (kind, holder, utc_day)
GROUP BY kind, holder, utc_day, crossed_ms
