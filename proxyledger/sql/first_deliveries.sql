-- Each proxy's distinct valid lines, as first delivered.
SELECT * FROM log_records
QUALIFY row_number() OVER (PARTITION BY numproxy, line ORDER BY batch_no) = 1
