SELECT c.numproxy, c.ipaddress, c.site, c.ts_ms,
       first(a.login ORDER BY a.ts_ms, a.login) AS login, min(a.ts_ms - c.ts_ms) AS delay_ms
FROM (SELECT * FROM log_records WHERE httpstatus LIKE '%/407') c
LEFT JOIN (SELECT * FROM log_records WHERE httpstatus NOT LIKE '%/407' AND login <> '-') a
  ON a.numproxy = c.numproxy AND a.ipaddress = c.ipaddress AND a.site = c.site
 AND a.ts_ms BETWEEN c.ts_ms AND c.ts_ms + 10000
GROUP BY ALL
