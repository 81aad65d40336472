SELECT ipaddress, utc_day, count(*) AS burst_requests, min(ts_ms) AS first_ms, max(n) AS peak_level
FROM (SELECT *, count(*) OVER (PARTITION BY ipaddress ORDER BY ts_ms RANGE 59999 PRECEDING) AS n
      FROM named_requests
      WHERE contains(httpstatus, 'DENIED') AND ipaddress IS NOT NULL)
WHERE n >= 10
GROUP BY ALL
