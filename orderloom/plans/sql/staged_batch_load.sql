-- The lines that a load of the staged batch inserts.
-- uses: customer_names_after_load orders_after_load product_names_after_load undisputed_lines
SELECT external_order_no, line_no, order_date, currency, buyer_code, customer_name AS buyer_name,
       supplier_code, sku, product_name, quantity, unit_price, net_amount
FROM undisputed_lines
JOIN orders_after_load USING (external_order_no)
JOIN product_names_after_load USING (sku)
LEFT JOIN customer_names_after_load ON customer_code = buyer_code
ANTI JOIN core_order_line USING (order_id, line_no)
