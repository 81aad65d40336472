WITH added AS (
    SELECT numproxy, CAST(epoch_ms(ts_ms) AS DATE) AS utc_day, sizeinbytes FROM unstored_records
), cut AS (
    SELECT numproxy, least(coalesce(min(last_summarised), DATE '0001-01-01'), min(utc_day)) AS first_redone
    FROM (SELECT DISTINCT numproxy FROM access_log)
    LEFT JOIN summary_ends USING (numproxy) LEFT JOIN added USING (numproxy)
    GROUP BY numproxy
), afterwards AS (
    SELECT numproxy, utc_day, 'request' AS kind, sizeinbytes, utc_day >= first_redone AS redone
    FROM (SELECT numproxy, utc_day, sizeinbytes FROM named_requests UNION ALL SELECT * FROM added)
    LEFT JOIN cut USING (numproxy)
    UNION ALL
    SELECT numproxy, utc_day, 'par' || par, sizeinbytes, false
    FROM dated_summaries LEFT JOIN cut USING (numproxy) WHERE first_redone IS NULL OR utc_day < first_redone
)
SELECT numproxy, utc_day,
       count(*) FILTER (kind = 'request') AS requests,
       sum(if(kind = 'request', sizeinbytes, 0))::BIGINT AS request_bytes,
       sum(if(kind = 'par1' OR redone, sizeinbytes, 0))::BIGINT AS par1_bytes,
       sum(if(kind = 'par2' OR redone, sizeinbytes, 0))::BIGINT AS par2_bytes
FROM afterwards
GROUP BY ALL
