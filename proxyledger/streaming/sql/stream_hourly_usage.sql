SELECT numproxy, ts_ms // 3600000 * 3600 AS hour_s, login, site_key,
       count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes
FROM first_deliveries
GROUP BY ALL
