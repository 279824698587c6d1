-- Four appends, each of all its candidates or of none.
WITH customer_offers AS (
    SELECT *, false AS has_null, count(*) OVER (PARTITION BY customer_code) > 1 AS repeated,
           customer_code IN (SELECT customer_code FROM core_customer) AS existing
    FROM stg_customer
), product_offers AS (
    SELECT *, uom IS NULL AS has_null, count(*) OVER (PARTITION BY sku) > 1 AS repeated,
           sku IN (SELECT sku FROM core_product) AS existing
    FROM stg_product
), order_offers AS (
    SELECT *, buyer_code NOT IN (
               SELECT customer_code FROM core_customer UNION ALL (
                   SELECT customer_code FROM customer_offers
                   QUALIFY NOT bool_or(repeated OR existing) OVER ())
           ) AS has_null,
           count(*) OVER (PARTITION BY external_order_no) > 1 AS repeated,
           external_order_no IN (SELECT external_order_no FROM core_order) AS existing
    FROM stg_order_header
), line_offers AS (
    SELECT *, false AS has_null,
           count(*) OVER (PARTITION BY external_order_no, line_no) > 1 AS repeated,
           EXISTS (
               FROM core_order o JOIN core_order_line l USING (order_id)
               WHERE o.external_order_no = s.external_order_no AND l.line_no = s.line_no
           ) AS existing
    FROM stg_order_line s
    WHERE external_order_no IN (
            SELECT external_order_no FROM core_order UNION ALL (
                SELECT external_order_no FROM order_offers
                QUALIFY NOT bool_or(has_null OR repeated OR existing) OVER ()))
      AND sku IN (
            SELECT sku FROM core_product UNION ALL (
                SELECT sku FROM product_offers
                QUALIFY NOT bool_or(has_null OR repeated OR existing) OVER ()))
), offers AS (
    SELECT 'core_customer' AS target_table, has_null, repeated, existing FROM customer_offers
    UNION ALL SELECT 'core_product', has_null, repeated, existing FROM product_offers
    UNION ALL SELECT 'core_order', has_null, repeated, existing FROM order_offers
    UNION ALL SELECT 'core_order_line', has_null, repeated, existing FROM line_offers
), sizes AS (
    SELECT 'core_customer' AS target_table, count(*) AS rows_before FROM core_customer
    UNION ALL SELECT 'core_product', count(*) FROM core_product
    UNION ALL SELECT 'core_order', count(*) FROM core_order
    UNION ALL SELECT 'core_order_line', count(*) FROM core_order_line
)
SELECT target_table, count(has_null) AS candidates, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (repeated) AS repeated_rows, count(*) FILTER (existing) AS existing_rows,
       if(null_rows + repeated_rows + existing_rows = 0, candidates, 0) AS rows_appended,
       rows_before + rows_appended AS rows_after
FROM sizes LEFT JOIN offers USING (target_table)
GROUP BY target_table, rows_before
