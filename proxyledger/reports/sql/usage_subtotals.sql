SELECT numproxy, http_method, content_type, count(*) AS requests,
       coalesce(sum(sizeinbytes), 0)::BIGINT AS total_bytes, count(DISTINCT ip_id) AS clients
FROM typed_requests
GROUP BY CUBE (numproxy, http_method, content_type)
