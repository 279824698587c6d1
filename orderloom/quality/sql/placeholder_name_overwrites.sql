-- Real names for which the load would stage a placeholder.
-- uses: stage_missing_customers stage_missing_products
SELECT 'customer' AS entity, customer_id AS entity_id, customer_code AS entity_code,
       c.customer_name AS current_name, s.customer_name AS placeholder_name
FROM core_customer c JOIN stage_missing_customers s USING (customer_code)
WHERE origin <> 'staged' AND c.customer_name NOT IN (
    customer_code, 'Buyer ' || customer_code, 'Supplier ' || customer_code)
UNION ALL
SELECT 'product', product_id, sku, p.product_name, s.product_name
FROM core_product p JOIN stage_missing_products s USING (sku)
WHERE origin <> 'staged' AND p.product_name NOT IN (sku, 'Product ' || sku)
