-- Each day of a product against all its lines of the last 28 days.
-- uses: fact_sales_view
SELECT product_id, d.order_date, sum(quantity) FILTER (f.order_date = d.order_date) AS quantity,
       sum(quantity) AS quantity_28d, count(DISTINCT buyer_id) AS buyers_28d
FROM (SELECT DISTINCT product_id, order_date FROM fact_sales_view) d
JOIN fact_sales_view f USING (product_id)
WHERE f.order_date BETWEEN d.order_date - 27 AND d.order_date
GROUP BY ALL
