-- Each staged row under the first outcome that applies to it.
-- uses: customer_names_after_load orders_after_load product_names_after_load
-- uses: undisputed_headers undisputed_lines
WITH headers AS (
    SELECT CASE
        WHEN row_number() OVER (
            PARTITION BY external_order_no, order_date, buyer_code, supplier_code, currency
        ) > 1 THEN 'repeat'
        WHEN external_order_no NOT IN (SELECT external_order_no FROM undisputed_headers)
            THEN 'conflict'
        WHEN external_order_no IN (SELECT external_order_no FROM core_order) THEN 'already_loaded'
        WHEN buyer_code NOT IN (SELECT customer_code FROM customer_names_after_load)
            THEN 'unknown_buyer'
        ELSE 'inserted' END AS outcome
    FROM stg_order_header
), lines AS (
    SELECT quantity, round(quantity::DECIMAL(38,4) * coalesce(unit_price, 0), 2) AS net, CASE
        WHEN row_number() OVER (
            PARTITION BY external_order_no, line_no, sku, quantity, unit_price
        ) > 1 THEN 'repeat'
        WHEN NOT EXISTS (
            FROM undisputed_lines u
            WHERE u.external_order_no = s.external_order_no AND u.line_no = s.line_no
        ) THEN 'conflict'
        WHEN EXISTS (
            FROM core_order o JOIN core_order_line l USING (order_id)
            WHERE o.external_order_no = s.external_order_no AND l.line_no = s.line_no
        ) THEN 'already_loaded'
        WHEN external_order_no NOT IN (SELECT external_order_no FROM orders_after_load)
            THEN 'unknown_order'
        WHEN sku NOT IN (SELECT sku FROM product_names_after_load) THEN 'unknown_sku'
        ELSE 'inserted' END AS outcome
    FROM stg_order_line s
)
SELECT 'stg_order_line' AS table_name, outcome, count(*) AS row_count, sum(quantity) AS quantity,
       sum(net) AS net_amount
FROM lines GROUP BY outcome
UNION ALL
SELECT 'stg_order_header', outcome, count(*), NULL, NULL FROM headers GROUP BY outcome
