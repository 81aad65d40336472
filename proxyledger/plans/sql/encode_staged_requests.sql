SELECT ts_ms, numproxy,
       (SELECT min(ip_id) FROM dim_ip d WHERE d.ipaddress = s.ipaddress) AS ip_id,
       (SELECT min(login_id) FROM dim_login d WHERE d.login = s.login) AS login_id,
       (SELECT min(status_id) FROM dim_status d WHERE d.httpstatus = s.httpstatus) AS status_id,
       sizeinbytes, site, http_method, mime
FROM staged_requests s
