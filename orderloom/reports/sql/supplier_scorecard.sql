-- Each supplier's year.
-- uses: dated_sales
WITH orders AS (
    SELECT supplier_id, order_year, buyer_id, order_id, sum(net_amount) AS net
    FROM dated_sales GROUP BY ALL
), typical AS (
    SELECT supplier_id, order_year, median(net::DOUBLE) AS median_order_net FROM orders GROUP BY ALL
), top_buyers AS (
    SELECT supplier_id, order_year, buyer_id AS top_buyer_id, sum(net) AS top_net
    FROM orders GROUP BY supplier_id, order_year, buyer_id
    QUALIFY row_number() OVER (
        PARTITION BY supplier_id, order_year ORDER BY top_net DESC, buyer_id) = 1
), totals AS (
    SELECT supplier_id, order_year, count(DISTINCT order_id) AS order_count,
           count(DISTINCT buyer_id) AS buyer_count, count(DISTINCT product_id) AS product_count,
           sum(net_amount) AS net_amount
    FROM dated_sales GROUP BY ALL
)
SELECT supplier_id, order_year, customer_name AS supplier_name, order_count, buyer_count,
       product_count, net_amount, median_order_net, top_buyer_id,
       if(net_amount > 0, top_net::DOUBLE / net_amount::DOUBLE, NULL) AS top_buyer_share
FROM totals
JOIN typical USING (supplier_id, order_year)
JOIN top_buyers USING (supplier_id, order_year)
LEFT JOIN core_customer ON customer_id = supplier_id
