-- The smallest id spreads along the links until nothing changes.
-- uses: trade_links
WITH RECURSIVE both_ways AS (
    SELECT buyer_id AS one, supplier_id AS other FROM trade_links
    UNION SELECT supplier_id, buyer_id FROM trade_links
), smallest(customer_id, network_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM core_customer
    UNION ALL
    SELECT other, min(s.network_id)
    FROM smallest s
    JOIN both_ways ON one = s.customer_id
    JOIN recurring.smallest known ON known.customer_id = other
    WHERE s.network_id < known.network_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM smallest
