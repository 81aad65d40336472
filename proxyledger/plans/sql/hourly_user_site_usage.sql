SELECT numproxy, ts_s // 3600 * 3600 AS hour_s, site, login_id, ip_id, status_id, ts_s, sizeinbytes
FROM fresh_summaries
WHERE par = 1
