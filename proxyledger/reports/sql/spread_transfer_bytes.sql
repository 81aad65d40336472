WITH flows AS (
    SELECT numproxy, sizeinbytes, ts_ms - elapsed_ms AS from_ms, if(elapsed_ms = 0, ts_ms + 1, ts_ms) AS until_ms
    FROM first_deliveries WHERE elapsed_ms IS NOT NULL
)
SELECT numproxy, minute_ms // 1000 AS minute_s, count(*) AS transfers,
       sum(sizeinbytes::DOUBLE * (least(until_ms, minute_ms + 60000) - greatest(from_ms, minute_ms))
           / (until_ms - from_ms)) AS flow_bytes
FROM (SELECT *, unnest(range(from_ms // 60000 * 60000, until_ms, 60000)) AS minute_ms FROM flows)
GROUP BY ALL
