-- The star as one wide table.
-- uses: dated_sales
SELECT order_line_id, order_month, f.order_date, external_order_no, line_no, currency,
       b.customer_code AS buyer_code, b.customer_name AS buyer_name, b.country AS buyer_country,
       s.customer_code AS supplier_code, s.customer_name AS supplier_name, sku, product_name, uom,
       quantity, unit_price, net_amount
FROM dated_sales f
JOIN core_order USING (order_id)
LEFT JOIN core_customer b ON b.customer_id = f.buyer_id
LEFT JOIN core_customer s ON s.customer_id = f.supplier_id
LEFT JOIN core_product USING (product_id)
