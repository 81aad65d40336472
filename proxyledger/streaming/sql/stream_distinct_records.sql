SELECT ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime, min(batch_no) AS first_batch
FROM log_records
GROUP BY ALL
