-- The 1,916th smallest of 2,016 values is the 101st largest.
SELECT numproxy, week_start, count(*) AS busy_slots, coalesce(list(bytes ORDER BY bytes DESC)[101], 0) AS p95_bytes,
       max(bytes) AS peak_bytes, p95_bytes * 8 / 300000000 AS p95_mbit
FROM (SELECT numproxy, date_trunc('week', utc_day)::DATE AS week_start, ts_ms // 300000,
             sum(sizeinbytes)::BIGINT AS bytes
      FROM named_requests GROUP BY ALL)
GROUP BY numproxy, week_start
