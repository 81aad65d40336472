-- Two names are one edit apart if they agree before some place and, after skipping one character, behind it.
WITH hosts AS (
    SELECT host, count(*) AS n FROM named_requests
    WHERE length(host) BETWEEN 6 AND 253 AND regexp_matches(host, '[a-z]')
    GROUP BY host
)
SELECT s.host AS suspect_host, k.host AS known_host, s.n AS suspect_requests, k.n AS known_requests
FROM hosts s JOIN hosts k ON k.n >= 20 AND k.n >= 5 * s.n
WHERE CASE WHEN levenshtein(s.host, k.host) <= 4
           THEN list_bool_or([left(s.host, i) = left(k.host, i)
                              AND (s.host[i + 2:] IN (k.host[i + 1:], k.host[i + 2:])
                                   OR s.host[i + 1:] = k.host[i + 2:])
                              FOR i IN range(length(s.host) + 1)]) END
