-- The orders and lines with an id that points to nothing, or to an order that has to go.
WITH orders AS (
    SELECT order_id,
           CASE WHEN b.customer_id IS NULL THEN 'unknown_buyer'
                WHEN s.customer_id IS NULL AND supplier_id IS NOT NULL THEN 'unknown_supplier'
           END AS fault,
           if(b.customer_id IS NULL, buyer_id, supplier_id) AS party_id
    FROM core_order
    LEFT JOIN core_customer b ON b.customer_id = buyer_id
    LEFT JOIN core_customer s ON s.customer_id = supplier_id
)
SELECT 'core_order' AS table_name, order_id AS row_id, fault AS reason, party_id AS missing_id,
       NULL::DECIMAL(32,2) AS sales_removed
FROM orders WHERE fault IS NOT NULL
UNION ALL
SELECT 'core_order_line', order_line_id,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN fault = 'unknown_buyer' THEN 'order_removed'
            WHEN p.product_id IS NULL THEN 'unknown_product' END AS reason,
       if(reason = 'unknown_product', l.product_id, l.order_id),
       if(o.order_id IS NULL, NULL,
          round(quantity::DECIMAL(38,4) * coalesce(unit_price, 0), 2))::DECIMAL(32,2)
FROM core_order_line l
LEFT JOIN orders o ON o.order_id = l.order_id
LEFT JOIN core_product p ON p.product_id = l.product_id
WHERE reason IS NOT NULL
