SELECT login, total_bytes, rank() OVER (ORDER BY total_bytes DESC) AS usage_rank,
       total_bytes / nullif(sum(total_bytes) OVER (), 0) AS byte_share,
       sum(total_bytes) OVER (ORDER BY total_bytes DESC) / nullif(sum(total_bytes) OVER (), 0) AS cumulative_share
FROM (SELECT login, sum(sizeinbytes)::BIGINT AS total_bytes FROM user_requests GROUP BY login)
