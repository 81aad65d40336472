WITH sightings AS (
    SELECT ipaddress, ts_ms, min(login) AS login FROM user_requests WHERE ipaddress IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ipaddress ORDER BY ts_ms)
              - row_number() OVER (PARTITION BY ipaddress, login ORDER BY ts_ms) AS run_no
    FROM sightings
)
SELECT ipaddress, min(ts_ms) AS from_ms, login, max(ts_ms) AS last_seen_ms,
       lead(min(ts_ms)) OVER (PARTITION BY ipaddress ORDER BY min(ts_ms)) AS until_ms, count(*) AS sightings
FROM numbered
GROUP BY ipaddress, login, run_no
