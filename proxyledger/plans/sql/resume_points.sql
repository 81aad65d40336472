SELECT numproxy, mark_ms,
       count(ts_ms) FILTER (ts_ms = mark_ms) AS rows_at_mark,
       epoch(last_summarised)::BIGINT AS refresh_from_s,
       count(ts_ms) FILTER (last_summarised IS NULL OR utc_day >= last_summarised) AS pending_requests
FROM stored_marks FULL JOIN summary_ends USING (numproxy) LEFT JOIN named_requests USING (numproxy)
GROUP BY ALL
