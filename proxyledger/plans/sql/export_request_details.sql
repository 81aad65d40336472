SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS request_time,
       numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime
FROM named_requests
