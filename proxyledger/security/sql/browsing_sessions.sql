WITH marked AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY login ORDER BY ts_ms) > 1800000 AS opens FROM user_requests
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY login ORDER BY ts_ms) AS session_no FROM marked
)
SELECT login, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS requests,
       sum(sizeinbytes)::BIGINT AS total_bytes,
       count(DISTINCT host) AS hosts, first(host ORDER BY ts_ms, host) AS entry_host
FROM numbered
GROUP BY login, session_no
