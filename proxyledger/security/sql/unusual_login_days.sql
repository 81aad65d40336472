WITH days AS (
    SELECT login, utc_day, sum(sizeinbytes)::BIGINT AS total_bytes FROM user_requests GROUP BY ALL
), usual AS (
    SELECT *, quantile_disc(total_bytes, 0.5) OVER (PARTITION BY login) AS usual_bytes
    FROM days
    QUALIFY count(*) OVER (PARTITION BY login) >= 5
)
SELECT *, (total_bytes - usual_bytes) / spread_bytes AS score
FROM (SELECT *, quantile_disc(abs(total_bytes - usual_bytes), 0.5) OVER (PARTITION BY login) AS spread_bytes FROM usual)
WHERE spread_bytes > 0 AND total_bytes - usual_bytes > 10 * spread_bytes
