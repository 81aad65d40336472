WITH habits AS (
    SELECT *, count(*) OVER (PARTITION BY login) AS size FROM (SELECT DISTINCT host, login FROM user_requests)
)
SELECT a.login AS login_a, b.login AS login_b, count(*) AS shared_hosts,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM habits a JOIN habits b USING (host)
WHERE a.login < b.login AND a.size >= 8 AND b.size >= 8
GROUP BY a.login, b.login, a.size, b.size
HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 7
