SELECT site, count(*) AS requests
FROM traffic
WHERE http_method <> 'CONNECT'
GROUP BY site
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
