-- The values of every valid line.
SELECT file_id, line_no, batch_no, line, numproxy,
       CAST(TRY_CAST(f[1] AS DECIMAL(13, 3)) * 1000 AS BIGINT) AS ts_ms,
       CASE WHEN regexp_full_match(f[2], '[0-9]{1,9}') THEN TRY_CAST(f[2] AS BIGINT) END AS elapsed_ms,
       f[3] AS ipaddress, f[4] AS httpstatus, TRY_CAST(f[5] AS BIGINT) AS sizeinbytes,
       f[6] AS http_method, f[7] AS site, f[8] AS login, f[9] AS upstream, f[10] AS mime,
       split_part(site, '/', 1) AS head,
       CASE WHEN regexp_matches(head, '(?s)^[A-Za-z0-9]+([-.][A-Za-z0-9]+)*.[A-Za-z]{2}')
            THEN array_to_string(string_split(head, '.')[-2:], '.') ELSE head END AS site_key
FROM log_lines
WHERE verdict = 'valid'
