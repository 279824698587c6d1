-- The lines that load against the orders and products as they are, without their new ids.
-- uses: undisputed_lines
SELECT order_id, line_no, product_id, quantity, unit_price, net_amount
FROM undisputed_lines
JOIN core_order USING (external_order_no)
JOIN core_product USING (sku)
ANTI JOIN core_order_line USING (order_id, line_no)
