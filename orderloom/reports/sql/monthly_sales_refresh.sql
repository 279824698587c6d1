-- The monthly summary computed afresh from the old lines and the newly loaded ones.
-- uses: fact_sales_view staged_batch_load
WITH lines AS (
    SELECT external_order_no, f.order_date, sku, quantity, net_amount, false AS is_added
    FROM fact_sales_view f JOIN core_order USING (order_id) JOIN core_product USING (product_id)
    UNION ALL
    SELECT external_order_no, order_date, sku, quantity, net_amount, true FROM staged_batch_load
)
SELECT date_trunc('month', order_date)::DATE AS order_month, sku, count(*) AS line_count,
       count(DISTINCT external_order_no) AS order_count, sum(quantity) AS quantity,
       sum(net_amount) AS net_amount, count(*) FILTER (is_added) AS added_lines
FROM lines GROUP BY order_month, sku
