-- Twenty steps of weighted PageRank.
-- uses: trade_links
WITH RECURSIVE moves AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY buyer_id) AS portion FROM trade_links
), traders AS (
    SELECT *, count(*) OVER () AS n
    FROM (SELECT DISTINCT unnest([buyer_id, supplier_id]) AS customer_id FROM trade_links)
), ranks AS (
    SELECT 0 AS step, customer_id, n, 1 / n AS importance FROM traders
    UNION ALL
    SELECT step + 1, customer_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(importance), 0) FROM ranks
               WHERE customer_id NOT IN (SELECT buyer_id FROM moves)) / n)
    FROM ranks LEFT JOIN (
        SELECT supplier_id AS customer_id, sum(importance * portion) AS received
        FROM ranks JOIN moves ON buyer_id = customer_id GROUP BY supplier_id
    ) USING (customer_id)
    WHERE step < 20
)
SELECT customer_id, importance,
       (SELECT count(*) FROM trade_links WHERE supplier_id = customer_id) AS direct_buyers
FROM ranks WHERE step = 20
