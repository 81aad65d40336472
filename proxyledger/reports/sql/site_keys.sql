SELECT site, site_key, bare_key, count(*) AS requests FROM bare_requests GROUP BY ALL
