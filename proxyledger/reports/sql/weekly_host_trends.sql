WITH weeks AS (
    SELECT host, date_trunc('week', utc_day)::DATE AS week_start, sum(sizeinbytes)::BIGINT AS this_week
    FROM named_requests GROUP BY ALL
)
SELECT host, week_start, coalesce(this_week, 0) AS total_bytes, coalesce(last_week, 0) AS previous_bytes,
       CASE WHEN week_start = min(week_start) OVER (PARTITION BY host) THEN 'new'
            WHEN this_week IS NULL THEN 'gone'
            WHEN last_week IS NULL THEN 'back'
            WHEN this_week > last_week THEN 'up'
            WHEN this_week < last_week THEN 'down'
            ELSE 'flat' END AS trend
FROM weeks
FULL JOIN (SELECT host, week_start + 7 AS week_start, this_week AS last_week FROM weeks) USING (host, week_start)
WHERE week_start <= (SELECT max(week_start) FROM weeks)
