SELECT numproxy, utc_day, count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes, max(ts_ms) AS last_ms,
       ceil(count(*) / 5000000)::BIGINT AS data_files
FROM named_requests
GROUP BY numproxy, utc_day
