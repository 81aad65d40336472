SELECT file_id, line_no, ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime
FROM log_records
