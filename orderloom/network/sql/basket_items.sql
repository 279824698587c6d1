-- The distinct products of each order, with the number of orders that hold each.
SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
FROM (SELECT DISTINCT order_id, product_id FROM core_order_line)
