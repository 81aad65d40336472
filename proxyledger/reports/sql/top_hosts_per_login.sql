WITH placed AS (
    SELECT login, host, count(*) AS n, sum(sizeinbytes) AS bytes,
           least(row_number() OVER (PARTITION BY login ORDER BY sum(sizeinbytes) DESC, host), 6)::INT AS place
    FROM user_requests GROUP BY login, host
)
SELECT login, place, min(host) FILTER (place <= 5) AS host, count(*) AS hosts,
       sum(n)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes
FROM placed
GROUP BY login, place
