SELECT batch_no, ts_ms, numproxy, ipaddress, login, httpstatus, sizeinbytes, site, http_method, mime
FROM (SELECT *, unnest(range(copies - coalesce(earlier_copies, 0)))
      FROM delivered_copies
      WHERE earlier_ms IS NULL OR ts_ms >= earlier_ms)
