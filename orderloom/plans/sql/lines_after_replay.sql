-- The lines that are refused before their orders and products arrive, and their fate afterwards.
-- uses: undisputed_headers undisputed_lines customers_with_merged_names products_with_merged_names
WITH later_orders AS (
    SELECT external_order_no FROM core_order
    UNION
    SELECT external_order_no FROM undisputed_headers
    SEMI JOIN customers_with_merged_names ON customer_code = buyer_code
), waiting AS (
    SELECT * EXCLUDE (net_amount),
           CASE WHEN external_order_no NOT IN (SELECT external_order_no FROM core_order)
                THEN 'unknown_order'
                WHEN sku NOT IN (SELECT sku FROM core_product) THEN 'unknown_sku'
           END AS first_reason,
           CASE WHEN external_order_no NOT IN (FROM later_orders) THEN 'unknown_order'
                WHEN sku NOT IN (SELECT sku FROM products_with_merged_names) THEN 'unknown_sku'
                ELSE 'loaded' END AS outcome,
           net_amount
    FROM undisputed_lines
    ANTI JOIN (FROM core_order JOIN core_order_line USING (order_id))
        USING (external_order_no, line_no)
)
SELECT * REPLACE (if(outcome = 'loaded', net_amount, NULL) AS net_amount)
FROM waiting WHERE first_reason IS NOT NULL
UNION
SELECT *, 'conflict', 'conflict', NULL
FROM stg_order_line ANTI JOIN undisputed_lines USING (external_order_no, line_no)
