-- Every stored request with the site key that it has once its scheme is removed.
SELECT *, split_part(regexp_replace(site, '^[A-Za-z]+://', ''), '/', 1) AS authority,
       CASE WHEN regexp_matches(authority, '(?s)^[A-Za-z0-9]+([-.][A-Za-z0-9]+)*.[A-Za-z]{2}')
            THEN array_to_string(string_split(authority, '.')[-2:], '.') ELSE authority END AS bare_key
FROM named_requests
