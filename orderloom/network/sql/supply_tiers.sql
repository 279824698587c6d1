-- A breadth-first walk from the end buyers.
-- uses: trade_links
WITH RECURSIVE reached(customer_id, tier, nearest_end_buyer) USING KEY (customer_id) AS (
    SELECT DISTINCT buyer_id, 0, buyer_id FROM trade_links
    WHERE buyer_id NOT IN (SELECT supplier_id FROM trade_links)
    UNION ALL
    SELECT supplier_id, min(tier) + 1, min(nearest_end_buyer)
    FROM reached JOIN trade_links ON buyer_id = customer_id
    WHERE supplier_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY supplier_id
)
SELECT * FROM (SELECT DISTINCT unnest([buyer_id, supplier_id]) AS customer_id FROM trade_links)
LEFT JOIN reached USING (customer_id)
