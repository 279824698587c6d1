-- The rows that are named by their code, with their sales.
-- uses: fact_sales_view
SELECT 'customer' AS entity, customer_id AS entity_id, customer_code AS entity_code,
       count(order_line_id) AS line_count, coalesce(sum(net_amount), 0) AS net_amount
FROM core_customer LEFT JOIN (
    SELECT DISTINCT order_line_id, net_amount, unnest([buyer_id, supplier_id]) AS customer_id
    FROM fact_sales_view
) USING (customer_id)
WHERE customer_name IN (customer_code, 'Buyer ' || customer_code, 'Supplier ' || customer_code)
GROUP BY ALL
UNION ALL
SELECT 'product', product_id, sku, count(order_line_id), coalesce(sum(net_amount), 0)
FROM core_product LEFT JOIN fact_sales_view USING (product_id)
WHERE product_name IN (sku, 'Product ' || sku)
GROUP BY ALL
