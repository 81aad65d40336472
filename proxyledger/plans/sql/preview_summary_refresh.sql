SELECT numproxy, utc_day AS day, count(par) AS discarded_rows, count(ts_ms) AS requests
FROM (SELECT numproxy, utc_day, par FROM dated_summaries
      UNION ALL BY NAME
      SELECT numproxy, utc_day, ts_ms FROM named_requests)
LEFT JOIN summary_ends USING (numproxy)
WHERE last_summarised IS NULL OR utc_day >= last_summarised
GROUP BY ALL
