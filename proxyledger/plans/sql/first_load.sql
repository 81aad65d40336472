SELECT numproxy, min(ts_ms) // 1000 AS ts_s, login, ipaddress, httpstatus, site_key AS site,
       sum(sizeinbytes)::BIGINT AS sizeinbytes
FROM log_records
GROUP BY numproxy, ts_ms // 3600000, login, ipaddress, httpstatus, site_key
