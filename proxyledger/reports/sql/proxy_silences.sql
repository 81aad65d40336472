SELECT *, (SELECT count(*) FROM traffic t
           WHERE t.numproxy <> g.numproxy AND from_ms < ts_ms AND ts_ms < until_ms) AS other_requests
FROM (SELECT numproxy, lag(ts_ms) OVER (PARTITION BY numproxy ORDER BY ts_ms) AS from_ms, ts_ms AS until_ms
      FROM traffic
      QUALIFY until_ms - from_ms > 3600000) g
