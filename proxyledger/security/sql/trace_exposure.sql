WITH RECURSIVE contacts AS (
    SELECT DISTINCT login, ipaddress, ts_ms, sizeinbytes >= 1000000000 AS suspect
    FROM user_requests WHERE ipaddress IS NOT NULL
), passes AS (
    SELECT 'login' AS from_kind, login AS from_name, 'ip' AS to_kind, ipaddress AS to_name, ts_ms FROM contacts
    UNION ALL
    SELECT 'ip', ipaddress, 'login', login, ts_ms FROM contacts
), reach(kind, member_name, at_ms) AS (
    SELECT 'login', login, ts_ms FROM contacts WHERE suspect
    UNION
    SELECT to_kind, to_name, ts_ms
    FROM reach JOIN passes ON from_kind = kind AND from_name = member_name AND ts_ms >= at_ms
)
SELECT kind, member_name, min(at_ms) AS exposed_ms FROM reach GROUP BY ALL
