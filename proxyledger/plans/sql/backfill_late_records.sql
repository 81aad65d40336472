SELECT DISTINCT ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime
FROM log_records JOIN stored_marks USING (numproxy) ANTI JOIN traffic USING (numproxy, ts_ms, sizeinbytes, site)
WHERE ts_ms < mark_ms
