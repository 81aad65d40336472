SELECT DISTINCT numproxy, last_summarised FROM dated_summaries
