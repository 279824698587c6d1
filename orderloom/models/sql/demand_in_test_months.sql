-- The real and the naive demand of each known product in the last three months.
-- uses: dated_sales
WITH demand AS (
    SELECT *, (SELECT date_trunc('month', max(order_date)) FROM core_order) AS last_month
    FROM dated_sales WHERE quantity > 0
)
SELECT product_id, (last_month - to_months(test_age))::DATE AS order_month,
       coalesce(sum(quantity) FILTER (age = test_age), 0) AS actual_quantity,
       coalesce(sum(quantity) FILTER (age = 3), 0) AS naive_quantity
FROM (
    SELECT *, date_diff('month', order_month, last_month) AS age, unnest([0, 1, 2]) AS test_age
    FROM demand
)
GROUP BY product_id, last_month, test_age HAVING max(age) >= 3
