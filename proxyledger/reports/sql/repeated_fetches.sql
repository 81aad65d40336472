SELECT host, count(*) AS fetches, sum(sizeinbytes)::BIGINT AS fetched_bytes,
       count(*) FILTER (again) AS refetches, sum(if(again, sizeinbytes, 0))::BIGINT AS refetched_bytes
FROM (SELECT *, ts_ms - lag(ts_ms) OVER w <= 3600000 AND sizeinbytes = lag(sizeinbytes) OVER w AS again
      FROM named_requests
      WHERE http_method = 'GET' AND httpstatus = 'TCP_MISS/200'
      WINDOW w AS (PARTITION BY numproxy, site ORDER BY ts_ms, sizeinbytes))
GROUP BY host
