WITH marked AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY ipaddress ORDER BY ts_ms) > 900000 AS opens FROM first_deliveries
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ipaddress ORDER BY ts_ms) AS session_no FROM marked
)
SELECT ipaddress, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY ipaddress, session_no
