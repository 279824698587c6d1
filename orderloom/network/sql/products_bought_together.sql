-- All pairs of all baskets, counted.
-- uses: basket_items
WITH pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.holders AS orders_a, b.holders AS orders_b
    FROM basket_items a JOIN basket_items b USING (order_id)
    WHERE a.product_id < b.product_id GROUP BY ALL HAVING pair_orders >= 3
)
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * (SELECT count(DISTINCT order_id) FROM basket_items) / (orders_a * orders_b)
           AS lift
FROM pairs
