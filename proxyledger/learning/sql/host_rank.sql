WITH RECURSIVE moves AS (
    SELECT lag(host) OVER w AS origin, host FROM user_requests
    WINDOW w AS (PARTITION BY login ORDER BY ts_ms, host)
    QUALIFY origin <> host AND ts_ms - lag(ts_ms) OVER w <= 1800000
), shares AS (
    SELECT origin, host, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share FROM moves GROUP BY origin, host
), ranks(step, host, score) AS (
    SELECT 0, host, 1 / count(*) OVER () FROM (SELECT DISTINCT host FROM user_requests)
    UNION ALL
    SELECT step + 1, host,
           0.85 * coalesce(inflow, 0)
           + (0.15 + 0.85 * sum(if(host IN (SELECT origin FROM shares), 0, score)) OVER ()) / count(*) OVER ()
    FROM ranks LEFT JOIN (SELECT s.host, sum(score * share) AS inflow
                          FROM ranks r JOIN shares s ON s.origin = r.host GROUP BY s.host) USING (host)
    WHERE step < 20
)
SELECT host, (SELECT count(*) FROM moves WHERE moves.host = ranks.host) AS moves_in, score FROM ranks WHERE step = 20
