SELECT numproxy, max(ts_ms) AS mark_ms FROM traffic GROUP BY numproxy
