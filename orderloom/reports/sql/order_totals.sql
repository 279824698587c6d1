-- Every order with the totals of its lines.
-- uses: fact_sales_view
SELECT order_id, external_order_no, o.order_date, o.buyer_id, count(order_line_id) AS line_count,
       count(DISTINCT product_id) AS product_count,
       count(order_line_id) FILTER (coalesce(unit_price, 0) = 0) AS unpriced_lines,
       coalesce(sum(net_amount), 0) AS net_amount
FROM core_order o LEFT JOIN fact_sales_view USING (order_id) GROUP BY ALL
