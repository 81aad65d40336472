-- Each record's copies per delivery, the most that an earlier delivery held, and the latest earlier time.
WITH counted AS (
    SELECT batch_no, ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime,
           count(*) AS copies
    FROM log_records GROUP BY ALL
)
SELECT *,
       (SELECT max(e.copies) FROM counted e
        WHERE e.batch_no < c.batch_no AND e.numproxy = c.numproxy AND e.ts_ms = c.ts_ms AND e.ipaddress = c.ipaddress
          AND e.login = c.login AND e.httpstatus = c.httpstatus AND e.sizeinbytes = c.sizeinbytes AND e.site = c.site
          AND e.http_method = c.http_method AND e.mime = c.mime) AS earlier_copies,
       (SELECT max(e.ts_ms) FROM counted e WHERE e.batch_no < c.batch_no AND e.numproxy = c.numproxy) AS earlier_ms
FROM counted c
