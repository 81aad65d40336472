WITH stored AS (
    SELECT 'login' AS dimension, login AS member_name, login_id AS id FROM dim_login
    UNION ALL SELECT 'ip', ipaddress, ip_id FROM dim_ip
    UNION ALL SELECT 'status', httpstatus, status_id FROM dim_status
), unseen AS (
    SELECT unnest(['login', 'ip', 'status']) AS dimension, unnest([login, ipaddress, httpstatus]) AS member_name
    FROM staged_requests
    EXCEPT SELECT dimension, member_name FROM stored
)
SELECT dimension, member_name, false AS is_new, min(id) AS stored_id, min(id) AS member_id FROM stored GROUP BY ALL
UNION ALL
SELECT dimension, member_name, true, NULL,
       coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY member_name)
FROM unseen LEFT JOIN (SELECT dimension, max(id) AS last_id FROM stored GROUP BY ALL) USING (dimension)
