-- The exact counts that the buyer sketches estimate.
-- uses: dated_sales
SELECT grain, period_start, count(*) AS line_count, count(DISTINCT buyer_id) AS buyers,
       count(DISTINCT (buyer_id, product_id)) AS buyer_products
FROM (
    SELECT *, unnest(['month', 'year', 'total']) AS grain,
           unnest([order_month, make_date(order_year, 1, 1), NULL]) AS period_start
    FROM dated_sales
)
GROUP BY ALL
