-- What the last call leaves of each code that was called.
-- uses: last_calls
SELECT entity, entity_code, entity_name, c.city, c.country, NULL AS uom, NULL AS list_price,
       call_id AS last_call_id, customer_id IS NULL AS is_new
FROM last_calls c LEFT JOIN core_customer ON customer_code = entity_code WHERE entity = 'customer'
UNION ALL
SELECT entity, entity_code, entity_name, NULL, NULL, coalesce(c.uom, p.uom, 'EA'), c.list_price,
       call_id, product_id IS NULL
FROM last_calls c LEFT JOIN core_product p ON sku = entity_code WHERE entity = 'product'
