-- The staged customers and the placeholders that complete them.
SELECT *, 'staged' AS origin FROM stg_customer
UNION ALL
SELECT DISTINCT buyer_code, 'Buyer ' || buyer_code, NULL, NULL, 'buyer'
FROM stg_order_header WHERE buyer_code NOT IN (SELECT customer_code FROM stg_customer)
UNION ALL
SELECT DISTINCT supplier_code, 'Supplier ' || supplier_code, NULL, NULL, 'supplier'
FROM stg_order_header
WHERE supplier_code IS NOT NULL
  AND supplier_code NOT IN (SELECT customer_code FROM stg_customer)
  AND supplier_code NOT IN (SELECT buyer_code FROM stg_order_header)
