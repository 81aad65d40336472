WITH aged AS (
    SELECT numproxy, utc_day, sizeinbytes, utc_day < max(utc_day) OVER () - 13 AS expired FROM named_requests
), afterwards AS (
    SELECT numproxy, utc_day, if(expired, 'expired', 'request') AS kind, sizeinbytes FROM aged
    UNION ALL
    SELECT numproxy, utc_day, 'par' || par, sizeinbytes
    FROM dated_summaries ANTI JOIN (SELECT * FROM aged WHERE expired) USING (numproxy, utc_day)
)
SELECT numproxy, utc_day,
       count(*) FILTER (kind = 'request') AS requests,
       sum(if(kind = 'request', sizeinbytes, 0))::BIGINT AS request_bytes,
       sum(if(kind IN ('par1', 'expired'), sizeinbytes, 0))::BIGINT AS par1_bytes,
       sum(if(kind IN ('par2', 'expired'), sizeinbytes, 0))::BIGINT AS par2_bytes
FROM afterwards
GROUP BY ALL
