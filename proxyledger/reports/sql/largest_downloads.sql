SELECT rank() OVER (ORDER BY sizeinbytes DESC) AS size_rank, ts_ms, numproxy, login, ipaddress, site, sizeinbytes
FROM named_requests
QUALIFY size_rank <= 100
