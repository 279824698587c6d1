-- Every row is tested against every rule of its table.
WITH tested AS (
    SELECT 'core_customer' AS table_name, MAP {
        'primary_key': customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1,
        'natural_key': count(*) OVER (PARTITION BY customer_code) > 1,
        'not_null': customer_id IS NULL OR customer_code IS NULL OR customer_name IS NULL
            OR created_at IS NULL,
        'length': length(customer_code) > 50 OR length(customer_name) > 200 OR length(city) > 100
            OR length(country) > 2
    } AS broken FROM core_customer
    UNION ALL
    SELECT 'core_product', MAP {
        'primary_key': product_id IS NULL OR count(*) OVER (PARTITION BY product_id) > 1,
        'natural_key': count(*) OVER (PARTITION BY sku) > 1,
        'not_null': product_id IS NULL OR sku IS NULL OR product_name IS NULL OR uom IS NULL
            OR created_at IS NULL,
        'length': length(sku) > 64 OR length(product_name) > 200 OR length(uom) > 16
    } FROM core_product
    UNION ALL
    SELECT 'core_order', MAP {
        'primary_key': order_id IS NULL OR count(*) OVER (PARTITION BY order_id) > 1,
        'natural_key': count(*) OVER (PARTITION BY external_order_no) > 1,
        'not_null': order_id IS NULL OR external_order_no IS NULL OR order_date IS NULL
            OR buyer_id IS NULL OR status IS NULL OR created_at IS NULL,
        'length': length(external_order_no) > 64 OR length(currency) > 3 OR length(status) > 32,
        'buyer_reference': buyer_id IS NOT NULL
            AND NOT EXISTS (FROM core_customer WHERE customer_id = buyer_id),
        'supplier_reference': supplier_id IS NOT NULL
            AND NOT EXISTS (FROM core_customer WHERE customer_id = supplier_id)
    } FROM core_order
    UNION ALL
    SELECT 'core_order_line', MAP {
        'primary_key': order_line_id IS NULL OR count(*) OVER (PARTITION BY order_line_id) > 1,
        'natural_key': count(*) OVER (PARTITION BY order_id, line_no) > 1,
        'not_null': order_line_id IS NULL OR order_id IS NULL OR line_no IS NULL
            OR product_id IS NULL OR quantity IS NULL,
        'length': false,
        'order_reference': order_id IS NOT NULL
            AND NOT EXISTS (FROM core_order o WHERE o.order_id = l.order_id),
        'product_reference': product_id IS NOT NULL
            AND NOT EXISTS (FROM core_product p WHERE p.product_id = l.product_id)
    } FROM core_order_line l
), checks AS (
    SELECT table_name,
           unnest(['primary_key', 'natural_key', 'not_null', 'length'] || further) AS check_name
    FROM (VALUES
        ('core_customer', []), ('core_product', []),
        ('core_order', ['buyer_reference', 'supplier_reference']),
        ('core_order_line', ['order_reference', 'product_reference'])
    ) AS listed(table_name, further)
)
SELECT table_name, check_name, count(broken) AS rows_checked,
       count(*) FILTER (broken[check_name]) AS violations
FROM checks LEFT JOIN tested USING (table_name) GROUP BY ALL
