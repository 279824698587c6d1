-- Each product's SKU and name once the completed staging table is merged.
-- uses: stage_missing_products
SELECT sku, coalesce(staged_name, product_name) AS product_name
FROM core_product FULL JOIN (
    SELECT sku, min(product_name) AS staged_name
    FROM stage_missing_products GROUP BY ALL HAVING count(DISTINCT product_name) = 1
) USING (sku)
