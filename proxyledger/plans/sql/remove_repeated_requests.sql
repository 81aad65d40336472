SELECT *, count(*) AS copies FROM traffic GROUP BY ALL
