SELECT * EXCLUDE (utc_day, last_summarised) FROM dated_summaries WHERE utc_day < last_summarised
UNION ALL
SELECT * EXCLUDE (utc_day, last_summarised) FROM fresh_summaries LEFT JOIN summary_ends USING (numproxy)
WHERE last_summarised IS NULL OR utc_day >= last_summarised
