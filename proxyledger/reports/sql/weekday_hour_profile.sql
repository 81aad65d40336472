WITH calendar AS (
    SELECT unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY)) AS utc_day FROM named_requests
), slots AS (
    SELECT numproxy, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS utc_hour
    FROM (SELECT numproxy, unnest(range(168)) AS slot FROM stored_marks)
)
SELECT s.numproxy, iso_weekday, utc_hour, count(ts_ms) AS requests,
       coalesce(sum(sizeinbytes), 0)::BIGINT AS total_bytes,
       total_bytes / (SELECT nullif(count(*), 0) FROM calendar c WHERE isodow(c.utc_day) = iso_weekday) AS mean_bytes
FROM slots s LEFT JOIN named_requests r
  ON r.numproxy = s.numproxy AND isodow(r.utc_day) = iso_weekday AND hour(epoch_ms(ts_ms)) = utc_hour
GROUP BY s.numproxy, iso_weekday, utc_hour
