SELECT numproxy, window_s, count(*) AS requests,
       count(*) FILTER (regexp_matches(httpstatus, '/5[0-9]{2}$')) AS errors,
       errors >= 3 AND errors * 10 >= requests AS alarm
FROM (SELECT *, (ts_ms // 300000 - unnest([0, 1, 2])) * 300 AS window_s FROM first_deliveries)
GROUP BY numproxy, window_s
