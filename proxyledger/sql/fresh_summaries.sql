-- Both summary grains, made from all stored requests.
SELECT min(ts_ms) // 1000 AS ts_s, numproxy, 1 AS par, login_id, ip_id, status_id, site_key AS site,
       sum(sizeinbytes)::BIGINT AS sizeinbytes, utc_day
FROM named_requests
GROUP BY numproxy, utc_day, ts_ms // 3600000, site_key, login_id, ip_id, status_id
UNION ALL
SELECT ts_ms // 1000, numproxy, 2, 0, 0, NULL, site_key, sum(sizeinbytes)::BIGINT, utc_day
FROM named_requests
GROUP BY numproxy, utc_day, ts_ms // 1000, site, site_key
