WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS size FROM (SELECT DISTINCT host, login FROM user_requests)
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_logins,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b USING (login)
WHERE a.host < b.host
GROUP BY a.host, b.host, a.size, b.size
HAVING count(*) >= 5 AND count(*) * 5 >= a.size + b.size - count(*)
