SELECT strftime(utc_day, '%Y-%m') AS utc_month, login, sum(summarised)::BIGINT AS summary_bytes,
       sum(recent)::BIGINT AS recent_bytes, sum(summarised + recent)::BIGINT AS total_bytes
FROM (SELECT utc_day, login, sizeinbytes AS summarised, 0 AS recent
      FROM dated_summaries LEFT JOIN dim_login USING (login_id)
      WHERE par = 1 AND utc_day < last_summarised
      UNION ALL
      SELECT utc_day, login, 0, sizeinbytes
      FROM named_requests LEFT JOIN summary_ends USING (numproxy)
      WHERE last_summarised IS NULL OR utc_day >= last_summarised)
GROUP BY ALL
