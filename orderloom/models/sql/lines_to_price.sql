-- The unpriced lines, and the priced ones of the last 90 days.
-- uses: fact_sales_view
SELECT order_line_id, if(unit_price > 0, 'test', 'missing') AS row_kind, unit_price
FROM fact_sales_view
WHERE row_kind = 'missing' OR order_date > (SELECT max(order_date) - 90 FROM core_order)
