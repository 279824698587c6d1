-- Every frequent set is extended, in each basket that holds it, by each later product.
-- uses: basket_items
WITH RECURSIVE items AS (
    FROM basket_items WHERE holders >= 20
), occurrences AS (
    SELECT order_id, [product_id] AS products FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences JOIN items USING (order_id) WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 20
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS order_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM basket_items) AS support
FROM occurrences WHERE len(products) >= 3 GROUP BY products
