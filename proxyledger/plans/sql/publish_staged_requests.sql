-- A new name stands for its new id: it has a name and no stored id, which no stored request has.
WITH published AS (
    SELECT *, CAST(epoch_ms(ts_ms) AS DATE) AS utc_day,
           (SELECT min(ip_id) FROM dim_ip d WHERE d.ipaddress = s.ipaddress) AS ip_id,
           (SELECT min(login_id) FROM dim_login d WHERE d.login = s.login) AS login_id,
           (SELECT min(status_id) FROM dim_status d WHERE d.httpstatus = s.httpstatus) AS status_id,
           split_part(site, '/', 1) AS head,
           CASE WHEN regexp_matches(head, '(?s)^[A-Za-z0-9]+([-.][A-Za-z0-9]+)*.[A-Za-z]{2}')
                THEN array_to_string(string_split(head, '.')[-2:], '.') ELSE head END AS site_key
    FROM staged_requests s
), cut AS (
    SELECT numproxy, least(coalesce(min(last_summarised), DATE '0001-01-01'), min(utc_day)) AS first_redone
    FROM published LEFT JOIN summary_ends USING (numproxy)
    GROUP BY numproxy
), redone AS (
    SELECT * FROM (SELECT * FROM named_requests UNION ALL BY NAME SELECT * FROM published) JOIN cut USING (numproxy)
    WHERE utc_day >= first_redone
)
SELECT ts_s, numproxy, par, login, ipaddress, httpstatus, site, sizeinbytes
FROM dated_summaries LEFT JOIN cut USING (numproxy)
LEFT JOIN dim_login USING (login_id) LEFT JOIN dim_ip USING (ip_id) LEFT JOIN dim_status USING (status_id)
WHERE first_redone IS NULL OR utc_day < first_redone
UNION ALL
SELECT min(ts_ms) // 1000, numproxy, 1, login, ipaddress, httpstatus, site_key, sum(sizeinbytes)::BIGINT
FROM redone
GROUP BY numproxy, ts_ms // 3600000, site_key, login_id, ip_id, status_id, login, ipaddress, httpstatus
UNION ALL
SELECT ts_ms // 1000, numproxy, 2, NULL, NULL, NULL, site_key, sum(sizeinbytes)::BIGINT
FROM redone
GROUP BY numproxy, ts_ms // 1000, site, site_key
