-- The sales lines with their month and year.
-- uses: fact_sales_view
SELECT *, date_trunc('month', order_date)::DATE AS order_month, year(order_date)::INT AS order_year
FROM fact_sales_view
