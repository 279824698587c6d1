-- All pairs of buyers with ten or more products whose ranges agree by at least a half.
-- uses: fact_sales_view
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY buyer_id) AS size
    FROM (SELECT DISTINCT buyer_id, product_id FROM fact_sales_view) QUALIFY size >= 10
)
SELECT a.buyer_id AS buyer_a, b.buyer_id AS buyer_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM ranges a JOIN ranges b USING (product_id) WHERE a.buyer_id < b.buyer_id
GROUP BY a.buyer_id, b.buyer_id, a.size, b.size HAVING jaccard >= 0.5
