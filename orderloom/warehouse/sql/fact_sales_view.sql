-- Each line with its order's date and parties and its net amount.
SELECT order_id, order_date, buyer_id, supplier_id, order_line_id, line_no, product_id, quantity,
       unit_price,
       round(quantity::DECIMAL(38,4) * coalesce(unit_price, 0), 2)::DECIMAL(32,2) AS net_amount
FROM core_order_line JOIN core_order USING (order_id)
