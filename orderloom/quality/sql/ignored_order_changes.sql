-- Staged values that differ from the loaded ones.
WITH compared AS (
    SELECT external_order_no, NULL::INT AS line_no,
           unnest(['order_date', 'buyer_code', 'supplier_code', 'currency']) AS field_name,
           unnest([h.order_date::TEXT, buyer_code, supplier_code, coalesce(h.currency, 'EUR')])
               AS staged_value,
           unnest([o.order_date::TEXT, b.customer_code, s.customer_code, coalesce(o.currency, 'EUR')])
               AS loaded_value
    FROM stg_order_header h
    JOIN core_order o USING (external_order_no)
    LEFT JOIN core_customer b ON b.customer_id = buyer_id
    LEFT JOIN core_customer s ON s.customer_id = supplier_id
    UNION ALL
    SELECT external_order_no, line_no, unnest(['sku', 'quantity', 'unit_price']),
           unnest([s.sku, s.quantity::TEXT, s.unit_price::TEXT]),
           unnest([p.sku, l.quantity::TEXT, l.unit_price::TEXT])
    FROM stg_order_line s
    JOIN core_order USING (external_order_no)
    JOIN core_order_line l USING (order_id, line_no)
    LEFT JOIN core_product p USING (product_id)
)
SELECT DISTINCT * FROM compared WHERE staged_value IS DISTINCT FROM loaded_value
