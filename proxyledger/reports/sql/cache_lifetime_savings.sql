WITH uses AS (
    SELECT numproxy, sizeinbytes,
           ts_ms - lag(ts_ms) OVER (PARTITION BY numproxy, site, sizeinbytes ORDER BY ts_ms) AS idle_ms
    FROM named_requests
    WHERE http_method = 'GET' AND httpstatus LIKE '%/200'
)
SELECT numproxy, lifetime_s, count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes,
       count(*) FILTER (idle_ms <= lifetime_s * 1000) AS possible_hits,
       sum(if(idle_ms <= lifetime_s * 1000, sizeinbytes, 0))::BIGINT AS saved_bytes
FROM (SELECT *, unnest([60, 600, 3600, 86400, 604800])::BIGINT AS lifetime_s FROM uses)
GROUP BY numproxy, lifetime_s
