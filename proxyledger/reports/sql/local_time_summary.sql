WITH clocks AS (
    SELECT *, timezone(time_zone, timezone('UTC', epoch_ms(ts_ms))) AS clock
    FROM (SELECT *, unnest(['Europe/Berlin', 'Asia/Kolkata']) AS time_zone FROM traffic)
)
SELECT time_zone, numproxy, strftime(clock, '%Y-%m-%d-%H') AS hour_label,
       epoch(timezone(time_zone, clock::DATE::TIMESTAMP))::BIGINT AS day_start_s,
       min(ts_ms // 1000) AS ts_s, count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes
FROM clocks
GROUP BY ALL
