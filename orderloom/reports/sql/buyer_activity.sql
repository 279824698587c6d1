-- Each buyer's recency, frequency and value.
-- uses: order_totals
SELECT buyer_id, ((SELECT max(order_date) FROM core_order) - max(order_date))::INT AS recency_days,
       count(*) AS order_count, sum(net_amount) AS net_amount
FROM order_totals GROUP BY buyer_id
