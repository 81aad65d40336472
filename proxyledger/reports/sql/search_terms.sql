WITH encoded AS (
    SELECT ip_id, ts_ms,
           [piece[3:] FOR piece IN string_split(regexp_extract(replace(site, '&quot', ''), '\?([^#]*)', 1), '&')
            IF starts_with(piece, 'q=')][1] AS raw
    FROM traffic
), decoded AS (
    SELECT *, trim(regexp_replace(lower(try(url_decode(replace(raw, '+', ' ')))), ' +', ' ', 'g'), ' ') AS phrase
    FROM encoded
    WHERE NOT contains(regexp_replace(raw, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
)
SELECT phrase, count(*) AS requests, count(DISTINCT ip_id) AS clients, min(ts_ms) AS first_ms
FROM decoded
WHERE phrase <> ''
GROUP BY phrase
