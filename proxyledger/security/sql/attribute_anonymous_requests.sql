SELECT a.ts_ms, a.numproxy, a.ipaddress, a.site, a.sizeinbytes,
       if(a.ts_ms - s.ts_ms <= 900000, s.login, NULL) AS likely_login,
       if(a.ts_ms - s.ts_ms <= 900000, a.ts_ms - s.ts_ms, NULL) AS age_ms
FROM (SELECT * FROM named_requests WHERE login = '-') a
ASOF LEFT JOIN (SELECT ipaddress, ts_ms, min(login) AS login FROM user_requests GROUP BY ALL) s
  ON a.ipaddress = s.ipaddress AND a.ts_ms >= s.ts_ms
