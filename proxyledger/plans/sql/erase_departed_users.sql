WITH present AS (
    SELECT login FROM staged_requests
    UNION
    SELECT login FROM named_requests WHERE utc_day > (SELECT max(utc_day) FROM named_requests) - 14
), departed AS (
    SELECT login_id FROM dim_login ANTI JOIN present USING (login) WHERE login <> '-'
), afterwards AS (
    SELECT login_id, login FROM dim_login ANTI JOIN departed USING (login_id)
    UNION ALL BY NAME
    SELECT login_id, ip_id, site, sizeinbytes AS request_bytes FROM traffic ANTI JOIN departed USING (login_id)
    UNION ALL BY NAME
    SELECT site_key AS site, sizeinbytes AS request_bytes FROM named_requests SEMI JOIN departed USING (login_id)
    UNION ALL BY NAME
    SELECT login_id, ip_id, sizeinbytes AS summary_bytes FROM traffic_summary ANTI JOIN departed USING (login_id)
    UNION ALL BY NAME
    SELECT sizeinbytes AS summary_bytes FROM traffic_summary SEMI JOIN departed USING (login_id)
)
SELECT login_id, max(login) AS login,
       count(request_bytes) AS requests, coalesce(sum(request_bytes), 0)::BIGINT AS request_bytes,
       count(summary_bytes) AS summary_rows, coalesce(sum(summary_bytes), 0)::BIGINT AS summary_bytes,
       count(DISTINCT ip_id) AS addresses, count(DISTINCT site) AS sites
FROM afterwards
GROUP BY login_id
