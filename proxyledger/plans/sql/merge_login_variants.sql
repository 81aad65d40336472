SELECT min(login_id) AS login_id, arg_min(login, login_id) AS login, count(*) - 1 AS merged_ids,
       sum((SELECT count(*) FROM traffic t WHERE t.login_id = d.login_id))::BIGINT AS requests,
       sum((SELECT count(*) FROM traffic_summary s WHERE s.login_id = d.login_id))::BIGINT AS summary_rows
FROM dim_login d
GROUP BY lower(d.login)
