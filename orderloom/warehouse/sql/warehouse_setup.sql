-- The objects of a warehouse that has taken over the tables.
-- uses: dim_customer_view dim_product_view fact_sales_view
SELECT * FROM (VALUES
    ('stg_order_header', 'stg', 'table', 5, (SELECT count(*) FROM stg_order_header)),
    ('stg_order_line', 'stg', 'table', 5, (SELECT count(*) FROM stg_order_line)),
    ('stg_customer', 'stg', 'table', 4, (SELECT count(*) FROM stg_customer)),
    ('stg_product', 'stg', 'table', 4, (SELECT count(*) FROM stg_product)),
    ('core_customer', 'core', 'table', 7, (SELECT count(*) FROM core_customer)),
    ('core_product', 'core', 'table', 7, (SELECT count(*) FROM core_product)),
    ('core_order', 'core', 'table', 8, (SELECT count(*) FROM core_order)),
    ('core_order_line', 'core', 'table', 7, (SELECT count(*) FROM core_order_line)),
    ('run_log', 'log', 'table', 5, (SELECT count(*) FROM run_log)),
    ('v_dim_customer', 'core', 'view', 5, (SELECT count(*) FROM dim_customer_view)),
    ('v_dim_product', 'core', 'view', 5, (SELECT count(*) FROM dim_product_view)),
    ('v_fact_sales', 'core', 'view', 10, (SELECT count(*) FROM fact_sales_view))
) AS objects(object_name, layer, object_kind, column_count, row_count)
