-- The staged keys that have several rows.
WITH staged AS (
    SELECT 'stg_customer' AS table_name, customer_code AS key_text, NULL::INT AS line_no,
           count(*) AS copies
    FROM stg_customer GROUP BY customer_code, customer_name, city, country
    UNION ALL
    SELECT 'stg_product', sku, NULL, count(*)
    FROM stg_product GROUP BY sku, product_name, uom, list_price
    UNION ALL
    SELECT 'stg_order_header', external_order_no, NULL, count(*)
    FROM stg_order_header GROUP BY external_order_no, order_date, buyer_code, supplier_code, currency
    UNION ALL
    SELECT 'stg_order_line', external_order_no, line_no, count(*)
    FROM stg_order_line GROUP BY external_order_no, line_no, sku, quantity, unit_price
)
SELECT table_name, key_text, line_no, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM staged GROUP BY ALL HAVING row_count > 1
