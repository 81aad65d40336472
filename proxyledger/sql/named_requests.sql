-- Every stored request with its names, day, host and site key.
SELECT t.*, l.login, i.ipaddress, s.httpstatus,
       CAST(epoch_ms(ts_ms) AS DATE) AS utc_day,
       translate(regexp_replace(split_part(regexp_replace(site, '^[A-Za-z]+://', ''), '/', 1), ':[0-9]+$', ''),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       split_part(site, '/', 1) AS head,
       CASE WHEN regexp_matches(head, '(?s)^[A-Za-z0-9]+([-.][A-Za-z0-9]+)*.[A-Za-z]{2}')
            THEN array_to_string(string_split(head, '.')[-2:], '.') ELSE head END AS site_key
FROM traffic t
LEFT JOIN dim_login l USING (login_id)
LEFT JOIN dim_ip i USING (ip_id)
LEFT JOIN dim_status s USING (status_id)
