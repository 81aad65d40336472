-- The records that one load of all lines adds to the stored requests.
SELECT ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime
FROM log_records LEFT JOIN stored_marks USING (numproxy)
WHERE mark_ms IS NULL OR ts_ms >= mark_ms
EXCEPT ALL
SELECT ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime
FROM named_requests
