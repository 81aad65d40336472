WITH first_seen AS (
    SELECT ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime, min(batch_no) AS batch_no
    FROM log_records GROUP BY ALL
), marked AS (
    SELECT *, greatest((SELECT max(ts_ms) FROM traffic t WHERE t.numproxy = r.numproxy),
                       (SELECT max(ts_ms) FROM first_seen e
                        WHERE e.numproxy = r.numproxy AND e.batch_no < r.batch_no)) AS mark_ms
    FROM first_seen r
)
SELECT batch_no, numproxy, mark_ms, count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM marked ANTI JOIN traffic USING (numproxy, ts_ms, sizeinbytes, site)
WHERE ts_ms < mark_ms
GROUP BY ALL
