-- The products after a merge of the staged names. New ones have a null id here.
SELECT sku, product_id, coalesce(staged_name, product_name) AS product_name,
       coalesce(uom, 'EA') AS uom, list_price,
       CASE WHEN product_id IS NULL THEN 'inserted'
            WHEN staged_name IS NULL THEN 'kept' ELSE 'updated' END AS change_kind
FROM core_product FULL JOIN (
    SELECT sku, min(product_name) AS staged_name
    FROM stg_product GROUP BY ALL HAVING count(DISTINCT product_name) = 1
) USING (sku)
