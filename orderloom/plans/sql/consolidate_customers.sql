-- Each clustered customer with its survivor, and its orders before and after they move there.
-- uses: duplicate_customer_clusters
WITH members AS (
    SELECT m.customer_id, m.customer_code, cluster_id AS survivor_id,
           s.customer_code AS survivor_code,
           (SELECT count(*) FROM core_order WHERE buyer_id = m.customer_id) AS bought_before,
           (SELECT count(*) FROM core_order WHERE supplier_id = m.customer_id) AS supplied_before
    FROM duplicate_customer_clusters m JOIN core_customer s ON s.customer_id = cluster_id
)
SELECT *,
       if(customer_id = survivor_id, sum(bought_before) OVER firm, 0)::BIGINT AS bought_after,
       if(customer_id = survivor_id, sum(supplied_before) OVER firm, 0)::BIGINT AS supplied_after
FROM members WINDOW firm AS (PARTITION BY survivor_id)
