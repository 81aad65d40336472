SELECT * FROM unstored_records
UNION ALL
SELECT * FROM staged_requests WHERE numproxy NOT IN (SELECT numproxy FROM access_log)
