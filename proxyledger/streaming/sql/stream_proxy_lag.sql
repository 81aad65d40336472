SELECT batch_no, numproxy, sum(copies)::BIGINT AS records,
       sum(if(ts_ms < earlier_ms, copies, 0))::BIGINT AS late_records,
       max(greatest(ts_ms, earlier_ms)) AS mark_ms, max(max(ts_ms)) OVER (ORDER BY batch_no) - mark_ms AS lag_ms
FROM delivered_copies
GROUP BY batch_no, numproxy
