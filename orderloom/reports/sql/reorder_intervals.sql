-- The gaps between a buyer's purchases of a product.
-- uses: fact_sales_view
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER by_day AS gap
    FROM (SELECT DISTINCT buyer_id, product_id, order_date FROM fact_sales_view WHERE quantity > 0)
    WINDOW by_day AS (PARTITION BY buyer_id, product_id ORDER BY order_date)
)
SELECT buyer_id, product_id, count(*) AS purchase_days, max(order_date) AS last_purchase,
       median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days,
       (SELECT max(order_date) FROM core_order) - last_purchase > 2 * median_gap_days AS is_overdue
FROM gaps GROUP BY buyer_id, product_id HAVING purchase_days >= 3
