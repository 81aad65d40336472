-- The number of open connections can only peak at the start of an hour or when one opens.
WITH connections AS (
    SELECT numproxy, ts_ms - elapsed_ms AS opens, ts_ms AS closes, opens // 3600000 * 3600 AS hour_s
    FROM first_deliveries WHERE elapsed_ms > 0
), levels AS (
    SELECT *, (SELECT count(*) FROM connections c
               WHERE c.numproxy = m.numproxy AND opens <= at_ms AND at_ms < closes) AS n
    FROM (SELECT DISTINCT numproxy, hour_s, unnest([opens, hour_s * 1000]) AS at_ms FROM connections) m
)
SELECT numproxy, hour_s, opened, max(n) AS peak_open, first(at_ms ORDER BY n DESC, at_ms) AS peak_ms
FROM levels JOIN (SELECT numproxy, hour_s, count(*) AS opened FROM connections GROUP BY ALL) USING (numproxy, hour_s)
GROUP BY ALL
