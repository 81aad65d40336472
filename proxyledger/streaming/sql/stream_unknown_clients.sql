SELECT kind, member_name, min(batch_no) AS first_batch, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM (SELECT 'login' AS kind, login AS member_name, batch_no, ts_ms FROM log_records ANTI JOIN dim_login USING (login)
      UNION ALL
      SELECT 'ip', ipaddress, batch_no, ts_ms FROM log_records ANTI JOIN dim_ip USING (ipaddress))
GROUP BY ALL
