SELECT numproxy, ts_ms // 3600000 * 3600 AS hour_s, bare_key AS site_key,
       count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes
FROM bare_requests
GROUP BY ALL
