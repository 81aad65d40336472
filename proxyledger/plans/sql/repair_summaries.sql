WITH broken AS (
    SELECT numproxy, utc_day, sum(sizeinbytes) AS par1_bytes, sum(sizeinbytes) AS par2_bytes
    FROM named_requests GROUP BY ALL
    EXCEPT
    SELECT numproxy, utc_day, sum(sizeinbytes) FILTER (par = 1), sum(sizeinbytes) FILTER (par = 2)
    FROM dated_summaries GROUP BY ALL
)
SELECT * EXCLUDE (utc_day, last_summarised) FROM dated_summaries ANTI JOIN broken USING (numproxy, utc_day)
UNION ALL
SELECT * EXCLUDE (utc_day) FROM fresh_summaries SEMI JOIN broken USING (numproxy, utc_day)
