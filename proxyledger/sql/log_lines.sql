-- Every archived line with its fields, counted from 1, and its verdict.
SELECT *,
       regexp_extract_all(regexp_replace(line, '[''"]', '&quot', 'g'), '[^\t-\r\x{85}\p{Z}]+') AS f,
       CASE WHEN line IN ('', chr(13)) THEN 'blank'
            WHEN len(f) = 0 THEN 'no_fields'
            WHEN len(f) < 10 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,10}(\.[0-9]{1,3})?') THEN 'bad_timestamp'
            WHEN NOT regexp_full_match(f[5], '[0-9]{1,18}') THEN 'bad_size'
            ELSE 'valid' END AS verdict
FROM access_log
