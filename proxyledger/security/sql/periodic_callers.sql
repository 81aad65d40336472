WITH calls AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY ipaddress, host ORDER BY ts_ms) AS gap
    FROM (SELECT DISTINCT ipaddress, host, ts_ms FROM named_requests WHERE ipaddress IS NOT NULL)
)
SELECT ipaddress, host, period_ms, count(gap) AS gaps,
       count(*) FILTER (10 * abs(gap - period_ms) <= period_ms) AS steady_gaps, min(ts_ms) AS first_ms
FROM (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY ipaddress, host) AS period_ms FROM calls)
GROUP BY ipaddress, host, period_ms
HAVING gaps >= 20 AND period_ms >= 10000 AND steady_gaps * 5 >= gaps * 4
