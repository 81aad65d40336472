-- Sets grow by one larger host at a time, and carry the baskets that hold them.
WITH RECURSIVE entries AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY login, utc_day) AS basket, host FROM user_requests
), support AS (
    SELECT greatest(5, (max(basket) + 199) // 200) AS needed FROM entries
), grown(hosts, last_host, set_size, holders) AS (
    SELECT host, host, 1, list(basket) FROM entries GROUP BY host HAVING count(*) >= (SELECT needed FROM support)
    UNION ALL
    SELECT hosts || ' ' || host, host, set_size + 1, list(basket)
    FROM (SELECT hosts, last_host, set_size, unnest(holders) AS basket FROM grown) JOIN entries USING (basket)
    WHERE host > last_host
    GROUP BY hosts, host, set_size
    HAVING count(*) >= (SELECT needed FROM support)
)
SELECT hosts, set_size, len(holders) AS baskets FROM grown WHERE set_size > 1
