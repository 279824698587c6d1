-- Buyers by their cumulative share of sales.
-- uses: fact_sales_view
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank,
           sum(net_amount) OVER best_first AS reached, sum(net_amount) OVER () AS total
    FROM (SELECT buyer_id, sum(net_amount) AS net_amount FROM fact_sales_view GROUP BY buyer_id)
    WHERE net_amount > 0
    WINDOW best_first AS (ORDER BY net_amount DESC, buyer_id)
)
SELECT buyer_id, net_amount, sales_rank, reached::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (reached - net_amount) < 80 * total THEN 'A'
            WHEN 100 * (reached - net_amount) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
