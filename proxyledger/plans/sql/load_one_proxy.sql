WITH added AS (
    SELECT numproxy, CAST(epoch_ms(ts_ms) AS DATE) AS utc_day, sizeinbytes FROM unstored_records WHERE numproxy = 1
), cut AS (
    SELECT 1 AS numproxy,
           least(coalesce((SELECT last_summarised FROM summary_ends WHERE numproxy = 1), DATE '0001-01-01'),
                 (SELECT min(utc_day) FROM added)) AS first_redone
), afterwards AS (
    SELECT numproxy, 'request' AS kind, sizeinbytes, utc_day >= first_redone AS redone
    FROM (SELECT numproxy, utc_day, sizeinbytes FROM named_requests UNION ALL SELECT * FROM added)
    LEFT JOIN cut USING (numproxy)
    UNION ALL
    SELECT numproxy, 'par' || par, sizeinbytes, false
    FROM dated_summaries LEFT JOIN cut USING (numproxy) WHERE first_redone IS NULL OR utc_day < first_redone
    UNION ALL
    SELECT numproxy, 'staged', sizeinbytes, false FROM staged_requests WHERE numproxy <> 1
)
SELECT numproxy,
       count(*) FILTER (kind = 'request') AS requests,
       sum(if(kind = 'request', sizeinbytes, 0))::BIGINT AS request_bytes,
       sum(if(kind = 'par1' OR redone, sizeinbytes, 0))::BIGINT AS par1_bytes,
       sum(if(kind = 'par2' OR redone, sizeinbytes, 0))::BIGINT AS par2_bytes,
       count(*) FILTER (kind = 'staged') AS staged_rows
FROM afterwards
GROUP BY numproxy
