-- Each line with the list price in force on arrival.
-- uses: edi_order_lines
WITH changes AS (
    SELECT entity_code, called_at, arg_max_null(list_price, call_id) AS price
    FROM upsert_calls WHERE entity = 'product' AND entity_name IS NOT NULL GROUP BY ALL
), priced AS (
    SELECT file_name, line_position, sku, unit_price,
           if(called_at IS NULL, list_price, price) AS list_price,
           CASE WHEN called_at IS NOT NULL THEN 'call'
                WHEN product_id IS NOT NULL THEN 'dimension' ELSE 'none' END AS price_source
    FROM edi_order_lines
    JOIN edi_files USING (file_name)
    LEFT JOIN core_product USING (sku)
    ASOF LEFT JOIN changes ON sku = entity_code AND received_at >= called_at
)
SELECT *, if(unit_price > 0 AND list_price > 0, unit_price::DOUBLE / list_price::DOUBLE, NULL)
           AS price_ratio
FROM priced
