WITH placed AS (
    SELECT numproxy, utc_day,
           row_number() OVER (PARTITION BY numproxy, utc_day ORDER BY sum(sizeinbytes) DESC, host)::INT AS place,
           host, count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes
    FROM named_requests GROUP BY numproxy, utc_day, host
), heaviest AS (
    SELECT numproxy, utc_day, host, login AS top_login
    FROM user_requests GROUP BY numproxy, utc_day, host, login
    QUALIFY row_number() OVER (PARTITION BY numproxy, utc_day, host ORDER BY sum(sizeinbytes) DESC, login) = 1
)
SELECT * FROM placed LEFT JOIN heaviest USING (numproxy, utc_day, host) WHERE place <= 10
