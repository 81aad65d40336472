SELECT route, peer, requests,
       ascending[(requests * 50 + 99) // 100] AS p50_ms, ascending[(requests * 95 + 99) // 100] AS p95_ms,
       ascending[(requests * 99 + 99) // 100] AS p99_ms, ascending[-1] AS max_ms
FROM (SELECT split_part(upstream, '/', 1) AS route, upstream[length(split_part(upstream, '/', 1)) + 2:] AS peer,
             count(*) AS requests, list(elapsed_ms ORDER BY elapsed_ms) AS ascending
      FROM first_deliveries
      WHERE elapsed_ms IS NOT NULL AND http_method <> 'CONNECT'
      GROUP BY ALL)
