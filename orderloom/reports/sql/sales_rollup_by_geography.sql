-- Sales by year, country and city, with subtotals.
-- uses: dated_sales
SELECT CASE grouping(order_year, country, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       order_year, country, city, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT buyer_id) AS buyer_count, sum(net_amount) AS net_amount
FROM dated_sales LEFT JOIN core_customer ON customer_id = buyer_id
GROUP BY ROLLUP (order_year, country, city) HAVING count(*) > 0
