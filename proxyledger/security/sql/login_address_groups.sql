WITH RECURSIVE links AS (
    SELECT DISTINCT login, ipaddress FROM user_requests WHERE ipaddress IS NOT NULL
), reach(login, other) AS (
    SELECT login, login FROM links
    UNION
    SELECT reach.login, b.login FROM reach JOIN links a ON a.login = reach.other JOIN links b USING (ipaddress)
)
SELECT reach.login, min(other) AS group_login, count(DISTINCT other) AS group_logins,
       count(DISTINCT ipaddress) AS group_addresses
FROM reach JOIN links ON links.login = reach.other
GROUP BY reach.login
