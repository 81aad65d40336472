SELECT * EXCLUDE (utc_day) FROM fresh_summaries WHERE par = 2
