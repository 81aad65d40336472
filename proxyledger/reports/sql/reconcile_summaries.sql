SELECT *, CASE WHEN request_bytes IS NULL THEN 'no_requests'
               WHEN par1_bytes IS NULL AND par2_bytes IS NULL THEN 'not_summarised'
               WHEN par1_bytes IS NULL OR par2_bytes IS NULL THEN 'grain_missing'
               WHEN par1_bytes = request_bytes AND par2_bytes = request_bytes THEN 'ok'
               WHEN par1_bytes = 2 * request_bytes AND par2_bytes = 2 * request_bytes THEN 'doubled'
               ELSE 'differs' END AS verdict
FROM (SELECT numproxy, utc_day, sum(sizeinbytes)::BIGINT AS request_bytes FROM named_requests GROUP BY ALL)
FULL JOIN (SELECT numproxy, utc_day, (sum(sizeinbytes) FILTER (par = 1))::BIGINT AS par1_bytes,
                  (sum(sizeinbytes) FILTER (par = 2))::BIGINT AS par2_bytes
           FROM dated_summaries WHERE par IN (1, 2) GROUP BY ALL) USING (numproxy, utc_day)
