-- The stored summary rows with their day and their proxy's last summarised day.
SELECT *, CAST(epoch_ms(ts_s * 1000) AS DATE) AS utc_day,
       CAST(epoch_ms(max(ts_s) OVER (PARTITION BY numproxy) * 1000) AS DATE) AS last_summarised
FROM traffic_summary
