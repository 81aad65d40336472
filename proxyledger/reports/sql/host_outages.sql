WITH answers AS (
    SELECT host, ts_ms, regexp_matches(httpstatus, '/5[0-9]{2}$') AS failed,
           regexp_matches(httpstatus, '/[23][0-9]{2}$') AND NOT contains(httpstatus, 'HIT') AS succeeded
    FROM named_requests
)
SELECT e.host, min(e.ts_ms) AS from_ms, max(e.ts_ms) AS last_error_ms, s.ts_ms AS recovered_ms, count(*) AS errors
FROM (SELECT * FROM answers WHERE failed) e
ASOF LEFT JOIN (SELECT * FROM answers WHERE succeeded) s ON e.host = s.host AND e.ts_ms <= s.ts_ms
WHERE e.ts_ms IS DISTINCT FROM s.ts_ms
GROUP BY e.host, s.ts_ms
HAVING count(*) >= 3
