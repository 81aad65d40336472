WITH split AS (
    SELECT ip_id, string_split(ipaddress, '.') AS octets,
           [if(half = '', [], string_split(half, ':')) FOR half IN string_split(ipaddress, '::')] AS halves
    FROM dim_ip
), expanded AS (
    SELECT *, CASE WHEN len(halves) = 1 THEN halves[1]
                   WHEN len(halves) = 2 AND len(flatten(halves)) < 8
                   THEN halves[1] || ['0' FOR n IN range(8 - len(flatten(halves)))] || halves[2] END AS hextets
    FROM split
), networks AS (
    SELECT ip_id,
           CASE WHEN len(octets) = 4 AND list_has_all([n::VARCHAR FOR n IN range(256)], octets)
                THEN array_to_string(octets[:3], '.') || '.0/24'
                WHEN len(hextets) = 8 AND list_bool_and([regexp_full_match(h, '[0-9A-Fa-f]{1,4}') FOR h IN hextets])
                THEN array_to_string([coalesce(nullif(ltrim(lower(h), '0'), ''), '0') FOR h IN hextets[:4]], ':')
                     || '::/64' END AS network
    FROM expanded
)
SELECT coalesce(network, 'unknown') AS subnet, utc_day, count(DISTINCT ipaddress) AS addresses,
       count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes
FROM named_requests LEFT JOIN networks USING (ip_id)
GROUP BY ALL
