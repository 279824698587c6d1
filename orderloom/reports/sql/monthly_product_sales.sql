-- Quantity and net amount per product and month.
-- uses: dated_sales
SELECT product_id, order_month, sum(quantity) AS quantity, sum(net_amount) AS net_amount
FROM dated_sales GROUP BY ALL
