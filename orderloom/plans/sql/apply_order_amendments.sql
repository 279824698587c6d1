-- Each amended header and line with the values that the warehouse holds afterwards.
-- uses: ignored_order_changes undisputed_headers undisputed_lines
WITH changed AS (
    SELECT DISTINCT external_order_no, line_no FROM ignored_order_changes
), headers AS (
    SELECT external_order_no, h.order_date, b.customer_id AS buyer_id, s.customer_id AS supplier_id,
           coalesce(h.currency, 'EUR') AS currency,
           CASE WHEN h.buyer_code IS NULL THEN 'conflict'
                WHEN b.customer_id IS NULL OR (supplier_code IS NOT NULL AND s.customer_id IS NULL)
                THEN 'unknown_code' ELSE 'applied' END AS outcome
    FROM changed
    LEFT JOIN undisputed_headers h USING (external_order_no)
    LEFT JOIN core_customer b ON b.customer_code = buyer_code
    LEFT JOIN core_customer s ON s.customer_code = supplier_code
    WHERE line_no IS NULL
), orders AS (
    SELECT external_order_no, order_id, coalesce(h.order_date, o.order_date) AS order_date,
           coalesce(h.buyer_id, o.buyer_id) AS buyer_id,
           if(outcome IS NULL, o.supplier_id, h.supplier_id) AS supplier_id,
           if(h.currency <> coalesce(o.currency, 'EUR'), h.currency, o.currency) AS currency
    FROM core_order o LEFT JOIN (FROM headers WHERE outcome = 'applied') h USING (external_order_no)
), lines AS (
    SELECT external_order_no, line_no,
           CASE WHEN s.sku IS NULL THEN 'conflict'
                WHEN p.product_id IS NULL THEN 'unknown_code' ELSE 'applied' END AS outcome,
           coalesce(p.product_id, l.product_id) AS product_id,
           if(outcome = 'applied', s.quantity, l.quantity) AS quantity,
           if(outcome = 'applied', s.unit_price, l.unit_price) AS unit_price,
           if(outcome = 'applied',
              s.net_amount - round(l.quantity::DECIMAL(38,4) * coalesce(l.unit_price, 0), 2),
              0)::DECIMAL(38,2) AS net_change
    FROM changed
    JOIN orders USING (external_order_no)
    JOIN core_order_line l USING (order_id, line_no)
    LEFT JOIN undisputed_lines s USING (external_order_no, line_no)
    LEFT JOIN core_product p ON p.sku = s.sku
)
SELECT external_order_no, line_no, outcome, order_date, buyer_id, supplier_id, currency, product_id,
       quantity, unit_price, net_change
FROM (FROM lines UNION ALL BY NAME SELECT external_order_no, outcome FROM headers)
JOIN orders USING (external_order_no)
