-- The staged products and the placeholders that complete them.
SELECT *, 'staged' AS origin FROM stg_product
UNION ALL
SELECT DISTINCT sku, 'Product ' || sku, NULL, NULL, 'line'
FROM stg_order_line WHERE sku NOT IN (SELECT sku FROM stg_product)
