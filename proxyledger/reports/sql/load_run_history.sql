WITH runs AS (
    SELECT datestart, max(dateend) - datestart AS duration,
           regexp_extract(message, '^([0-9]{1,15}) entries read, of which new ([0-9]{1,15}) added$',
                          ['r', 'a']) AS numbers
    FROM load_runs GROUP BY datestart, message
)
SELECT CAST(epoch_ms(datestart * 1000) AS DATE) AS utc_day, count(*) AS runs,
       count(*) FILTER (duration < 0) AS unfinished, count(*) FILTER (duration > 900) AS overlong,
       max(duration) FILTER (duration >= 0) AS longest_s,
       sum(coalesce(TRY_CAST(numbers.r AS BIGINT), 0))::BIGINT AS lines_read,
       sum(coalesce(TRY_CAST(numbers.a AS BIGINT), 0))::BIGINT AS added
FROM runs
GROUP BY ALL
