-- The products after all upsert calls. New ones have a null id here.
-- uses: last_calls
SELECT sku, product_id, product_name, uom, list_price, 'kept' AS change_kind,
       0::BIGINT AS calls_applied
FROM core_product ANTI JOIN last_calls ON entity = 'product' AND entity_code = sku
UNION ALL
SELECT entity_code, product_id, entity_name, coalesce(c.uom, p.uom, 'EA'), c.list_price,
       if(product_id IS NULL, 'inserted', 'updated'), calls
FROM last_calls c LEFT JOIN core_product p ON entity_code = sku WHERE entity = 'product'
