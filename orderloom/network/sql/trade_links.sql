-- The orders from each known buyer to each other known supplier.
SELECT buyer_id, supplier_id, count(*) AS weight FROM core_order
WHERE buyer_id <> supplier_id
  AND buyer_id IN (SELECT customer_id FROM core_customer)
  AND supplier_id IN (SELECT customer_id FROM core_customer)
GROUP BY ALL
