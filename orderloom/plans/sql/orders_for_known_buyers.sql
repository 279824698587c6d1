-- The orders that load against the customers as they are, without their new ids.
-- uses: undisputed_headers
SELECT external_order_no, order_date, b.customer_id AS buyer_id, s.customer_id AS supplier_id,
       coalesce(currency, 'EUR') AS currency, 'RECEIVED' AS status
FROM undisputed_headers
ANTI JOIN core_order USING (external_order_no)
JOIN core_customer b ON b.customer_code = buyer_code
LEFT JOIN core_customer s ON s.customer_code = supplier_code
