WITH calendar AS (
    SELECT unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY))::DATE AS utc_day FROM named_requests
), standing AS (
    SELECT c.utc_day, login, c.utc_day - max(a.utc_day) AS since_last, c.utc_day - min(a.utc_day) AS since_first
    FROM calendar c LEFT JOIN (SELECT DISTINCT login, utc_day FROM user_requests) a ON a.utc_day <= c.utc_day
    GROUP BY c.utc_day, login
)
SELECT utc_day, count(*) FILTER (since_last = 0) AS active_logins, count(*) FILTER (since_last <= 6) AS active_7d,
       count(*) FILTER (since_first = 0) AS new_logins, count(*) FILTER (since_last = 7) AS lapsed_logins
FROM standing
GROUP BY utc_day
