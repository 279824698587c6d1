-- The buyers as they stood 180 days before the latest order, and whether they ordered again.
WITH aged AS (
    SELECT buyer_id, (SELECT max(order_date) - 180 FROM core_order) - order_date AS age
    FROM core_order
)
SELECT buyer_id, count(*) FILTER (age >= 0) AS orders_before,
       (min(age) FILTER (age >= 0))::INT AS recency_days, bool_and(age >= 0) AS has_lapsed
FROM aged GROUP BY buyer_id HAVING orders_before > 0
