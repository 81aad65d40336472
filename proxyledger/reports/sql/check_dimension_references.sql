WITH listed AS (
    SELECT 'login' AS kind, login_id AS id, login AS member_name FROM dim_login
    UNION ALL SELECT 'ip', ip_id, ipaddress FROM dim_ip
    UNION ALL SELECT 'status', status_id, httpstatus FROM dim_status
), used AS (
    SELECT unnest(['login', 'ip', 'status']) AS kind, unnest([login_id, ip_id, status_id]) AS id FROM traffic
), unlisted AS (
    SELECT * FROM used ANTI JOIN listed USING (kind, id)
), repeated AS (
    SELECT kind FROM listed GROUP BY kind, member_name HAVING count(*) > 1
)
SELECT dimension,
       (SELECT count(*) FROM listed WHERE kind = dimension) AS members,
       (SELECT count(*) FROM repeated WHERE kind = dimension) AS repeated_names,
       (SELECT count(*) FROM listed ANTI JOIN used USING (kind, id) WHERE kind = dimension) AS unused_members,
       (SELECT count(*) FROM used WHERE kind = dimension AND id IS NULL) AS null_rows,
       (SELECT count(id) FROM unlisted WHERE kind = dimension) AS dangling_rows,
       (SELECT count(DISTINCT id) FROM unlisted WHERE kind = dimension) AS dangling_ids
FROM (VALUES ('login'), ('ip'), ('status')) kinds(dimension)
