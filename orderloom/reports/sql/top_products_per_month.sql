-- The ten best-selling products of each month.
-- uses: monthly_product_sales
SELECT order_month, (row_number() OVER best_first)::INT AS sales_rank, product_id, sku,
       product_name, quantity, net_amount,
       net_amount::DOUBLE / nullif(sum(net_amount) OVER (PARTITION BY order_month), 0)::DOUBLE
           AS net_share
FROM monthly_product_sales LEFT JOIN core_product USING (product_id)
WINDOW best_first AS (PARTITION BY order_month ORDER BY net_amount DESC, product_id)
QUALIFY sales_rank <= 10
