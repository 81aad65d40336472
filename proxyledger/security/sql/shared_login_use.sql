WITH instants AS (
    SELECT login, ipaddress, ts_ms, count(*) AS n FROM user_requests GROUP BY ALL
), partnered AS (
    SELECT login, a.ipaddress AS own, b.ipaddress AS other, a.ts_ms, a.n, min(abs(a.ts_ms - b.ts_ms)) AS gap
    FROM instants a JOIN instants b USING (login)
    WHERE a.ipaddress <> b.ipaddress AND abs(a.ts_ms - b.ts_ms) <= 300000
    GROUP BY ALL
)
SELECT login, least(own, other) AS address_a, greatest(own, other) AS address_b,
       sum(n)::BIGINT AS close_requests, min(ts_ms) AS first_ms, min(gap) AS min_gap_ms
FROM partnered
GROUP BY ALL
