-- Customers and products without an order in the last 365 days.
-- uses: fact_sales_view
WITH uses AS (
    SELECT 'customer' AS entity, unnest([buyer_id, supplier_id]) AS entity_id, order_id, order_date
    FROM core_order
    UNION ALL
    SELECT 'product', product_id, order_id, order_date FROM fact_sales_view
), entities AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, customer_code AS entity_code
    FROM core_customer
    UNION ALL
    SELECT 'product', product_id, sku FROM core_product
)
SELECT entity, entity_id, entity_code, max(order_date) AS last_used,
       count(DISTINCT order_id) AS order_count
FROM entities LEFT JOIN uses USING (entity, entity_id)
GROUP BY entity, entity_id, entity_code
HAVING last_used IS NULL OR last_used <= (SELECT max(order_date) - 365 FROM core_order)
