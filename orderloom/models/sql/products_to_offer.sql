-- What only others had bought 180 days before the latest order, ranked by its number of buyers.
-- uses: fact_sales_view
WITH purchases AS (
    SELECT buyer_id, product_id,
           min(order_date) <= (SELECT max(order_date) - 180 FROM core_order) AS is_early
    FROM fact_sales_view WHERE quantity > 0 GROUP BY buyer_id, product_id
), products AS (
    SELECT product_id, count(*) AS buyers FROM purchases WHERE is_early GROUP BY ALL
), offers AS (
    SELECT buyer_id, unnest((SELECT list(product_id) FROM products)) AS product_id
    FROM (SELECT DISTINCT buyer_id FROM purchases WHERE is_early)
)
SELECT buyer_id, product_id, is_early IS NOT NULL AS is_hit,
       row_number() OVER (PARTITION BY buyer_id ORDER BY buyers DESC, product_id) AS popular_rank
FROM offers JOIN products USING (product_id) LEFT JOIN purchases USING (buyer_id, product_id)
WHERE is_early IS NOT TRUE
