WITH running AS (
    SELECT login, strftime(epoch_ms(ts_ms), '%Y-%m') AS utc_month, batch_no,
           sum(sizeinbytes) OVER (PARTITION BY login, utc_month ORDER BY batch_no) AS used
    FROM first_deliveries
    WHERE login <> '-'
)
SELECT login, utc_month, min(batch_no) AS batch_no, min(used)::BIGINT AS used_bytes
FROM running
WHERE used > 10000000
GROUP BY ALL
