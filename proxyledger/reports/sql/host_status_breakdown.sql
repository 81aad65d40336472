SELECT host, count(*) AS requests,
       count(*) FILTER (regexp_matches(httpstatus, '/2[0-9]{2}$')) AS n_2xx,
       count(*) FILTER (regexp_matches(httpstatus, '/3[0-9]{2}$')) AS n_3xx,
       count(*) FILTER (regexp_matches(httpstatus, '/4[0-9]{2}$')) AS n_4xx,
       count(*) FILTER (regexp_matches(httpstatus, '/5[0-9]{2}$')) AS n_5xx,
       requests - n_2xx - n_3xx - n_4xx - n_5xx AS n_other,
       count(*) FILTER (contains(httpstatus, 'DENIED')) AS denied,
       n_5xx / requests AS failure_share
FROM named_requests
GROUP BY host
