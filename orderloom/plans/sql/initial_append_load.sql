-- The lines that a first fill by plain appends stores.
-- uses: undisputed_headers undisputed_lines
WITH customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_customer)
    QUALIFY count(*) OVER (PARTITION BY customer_code) = 1
), products AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_product)
    QUALIFY count(*) OVER (PARTITION BY sku) = 1 AND uom IS NOT NULL
)
SELECT external_order_no, line_no, order_date, currency, buyer_code, b.city AS buyer_city,
       b.country AS buyer_country, s.customer_code AS supplier_code, sku, uom, list_price, quantity,
       unit_price, net_amount
FROM undisputed_lines
JOIN undisputed_headers h USING (external_order_no)
JOIN products USING (sku)
JOIN customers b ON b.customer_code = buyer_code
LEFT JOIN customers s ON s.customer_code = h.supplier_code
