-- The customers and products that calls or streamed lines name. New ones have a null id here.
-- uses: stream_edi_to_sales_facts stream_master_upserts
WITH sold AS (
    SELECT entity, entity_code, count(*) AS lines, sum(net_amount) AS amount
    FROM (
        SELECT 'customer' AS entity, unnest(list_distinct([buyer_code, supplier_code])) AS entity_code,
               net_amount
        FROM stream_edi_to_sales_facts
        UNION ALL
        SELECT 'product', sku, net_amount FROM stream_edi_to_sales_facts
    ) GROUP BY ALL
), given AS (
    SELECT 'customer' AS entity, customer_code AS entity_code, customer_id AS entity_id,
           customer_name AS entity_name, city, country, NULL AS uom, NULL AS list_price
    FROM core_customer
    UNION ALL
    SELECT 'product', sku, product_id, product_name, NULL, NULL, uom, list_price FROM core_product
)
SELECT entity, entity_code, entity_id,
       coalesce(u.entity_name, g.entity_name, entity_code) AS entity_name,
       if(last_call_id IS NULL, g.city, u.city) AS city,
       if(last_call_id IS NULL, g.country, u.country) AS country,
       if(entity = 'product', coalesce(u.uom, g.uom, 'EA'), NULL) AS uom,
       if(last_call_id IS NULL, g.list_price, u.list_price) AS list_price,
       coalesce(lines, 0) AS line_count, coalesce(amount, 0)::DECIMAL(38,2) AS net_amount
FROM sold
FULL JOIN stream_master_upserts u USING (entity, entity_code)
LEFT JOIN given g USING (entity, entity_code)
