WITH sources AS (
    SELECT numproxy, ts_ms, sizeinbytes, site,
           if(count(DISTINCT ipaddress) = 1, min(ipaddress), NULL) AS only_address,
           if(count(DISTINCT login) = 1, min(login), NULL) AS only_login,
           if(count(DISTINCT httpstatus) = 1, min(httpstatus), NULL) AS only_status
    FROM log_records GROUP BY numproxy, ts_ms, sizeinbytes, site
), repaired AS (
    SELECT ts_ms, numproxy,
           coalesce(t.ip_id, (SELECT min(ip_id) FROM dim_ip WHERE ipaddress = only_address)) AS ip_id,
           coalesce(t.login_id, (SELECT min(login_id) FROM dim_login WHERE login = only_login)) AS login_id,
           coalesce(t.status_id, (SELECT min(status_id) FROM dim_status WHERE httpstatus = only_status)) AS status_id,
           sizeinbytes, site, http_method, mime, list_count([t.ip_id, t.login_id, t.status_id]) AS ids_before
    FROM traffic t LEFT JOIN sources USING (numproxy, ts_ms, sizeinbytes, site)
)
SELECT * EXCLUDE (ids_before), (list_count([ip_id, login_id, status_id]) - ids_before)::INT AS filled_ids
FROM repaired
WHERE ids_before < 3
