SELECT numproxy, utc_day, count(*) AS requests, sum(sizeinbytes)::BIGINT AS total_bytes,
       count(*) FILTER (is_hit) AS hits, sum(if(is_hit, sizeinbytes, 0))::BIGINT AS hit_bytes,
       hits / requests AS hit_ratio, hit_bytes / nullif(total_bytes, 0) AS byte_hit_ratio
FROM (SELECT *, regexp_matches(httpstatus, 'HIT|REFRESH_UNMODIFIED') AS is_hit FROM named_requests)
WHERE http_method <> 'CONNECT' AND NOT contains(httpstatus, 'DENIED')
GROUP BY numproxy, utc_day
