-- The staged rows that name something unknown.
WITH codes AS (
    SELECT customer_code FROM core_customer UNION SELECT customer_code FROM stg_customer
), new_headers AS (
    FROM stg_order_header ANTI JOIN core_order USING (external_order_no)
), problems AS (
    SELECT external_order_no, NULL::INT AS line_no, 'unknown_buyer' AS problem,
           buyer_code AS missing_key
    FROM new_headers WHERE buyer_code NOT IN (FROM codes)
    UNION ALL
    SELECT external_order_no, NULL, 'unknown_supplier', supplier_code
    FROM new_headers WHERE supplier_code IS NOT NULL AND supplier_code NOT IN (FROM codes)
    UNION ALL
    SELECT external_order_no, line_no, 'unknown_order', external_order_no
    FROM stg_order_line WHERE external_order_no NOT IN (
        SELECT external_order_no FROM core_order
        UNION SELECT external_order_no FROM stg_order_header WHERE buyer_code IN (FROM codes))
    UNION ALL
    SELECT external_order_no, line_no, 'unknown_sku', sku FROM stg_order_line
    WHERE sku NOT IN (SELECT sku FROM core_product UNION SELECT sku FROM stg_product)
)
SELECT *, count(*) AS staged_rows FROM problems GROUP BY ALL
