-- All orders after the load, with codes for their parties. New ones have a null id here.
-- uses: customer_names_after_load undisputed_headers
SELECT order_id, external_order_no, order_date, currency, b.customer_code AS buyer_code,
       s.customer_code AS supplier_code
FROM core_order
LEFT JOIN core_customer b ON b.customer_id = buyer_id
LEFT JOIN core_customer s ON s.customer_id = supplier_id
UNION ALL
SELECT NULL, external_order_no, order_date, coalesce(currency, 'EUR'), buyer_code, s.customer_code
FROM undisputed_headers
ANTI JOIN core_order USING (external_order_no)
JOIN customer_names_after_load b ON b.customer_code = buyer_code
LEFT JOIN customer_names_after_load s ON s.customer_code = supplier_code
