-- Staged keys that match a loaded one only without regard to case and outer spaces.
WITH mentioned AS (
    SELECT unnest(['order', 'customer', 'customer']) AS entity,
           unnest([external_order_no, buyer_code, supplier_code]) AS staged_key
    FROM stg_order_header
    UNION ALL
    SELECT unnest(['order', 'product']), unnest([external_order_no, sku]) FROM stg_order_line
), loaded AS (
    SELECT 'order' AS entity, external_order_no AS loaded_key FROM core_order
    UNION ALL SELECT 'customer', customer_code FROM core_customer
    UNION ALL SELECT 'product', sku FROM core_product
)
SELECT entity, staged_key, min(loaded_key) AS loaded_key, mentions
FROM (SELECT *, count(*) AS mentions FROM mentioned GROUP BY ALL) JOIN loaded USING (entity)
WHERE upper(trim(staged_key, ' ')) = upper(trim(loaded_key, ' '))
GROUP BY ALL HAVING bool_and(loaded.loaded_key <> staged_key)
