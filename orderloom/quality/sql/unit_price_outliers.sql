-- Prices beyond a factor of five from their product's median.
WITH priced AS (
    SELECT *, median(unit_price::DECIMAL(30,5)) OVER (PARTITION BY product_id) AS usual
    FROM core_order_line WHERE unit_price > 0
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
)
SELECT order_line_id, product_id, unit_price, usual::DOUBLE AS median_price,
       unit_price::DOUBLE / usual::DOUBLE AS price_ratio
FROM priced WHERE unit_price > 5 * usual OR 5 * unit_price::DECIMAL(30,5) < usual
