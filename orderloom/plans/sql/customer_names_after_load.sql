-- Each customer's code and name once the completed staging table is merged.
-- uses: stage_missing_customers
SELECT customer_code, coalesce(staged_name, customer_name) AS customer_name
FROM core_customer FULL JOIN (
    SELECT customer_code, min(customer_name) AS staged_name
    FROM stage_missing_customers GROUP BY ALL HAVING count(DISTINCT customer_name) = 1
) USING (customer_code)
