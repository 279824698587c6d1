-- Sales per day and supplier.
-- uses: fact_sales_view
SELECT order_date, supplier_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(net_amount) AS net_amount
FROM fact_sales_view GROUP BY ALL
