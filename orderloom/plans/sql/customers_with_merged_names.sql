-- The customers after a merge of the staged names. New ones have a null id here.
SELECT customer_code, customer_id, coalesce(staged_name, customer_name) AS customer_name, city,
       country,
       CASE WHEN customer_id IS NULL THEN 'inserted'
            WHEN staged_name IS NULL THEN 'kept' ELSE 'updated' END AS change_kind
FROM core_customer FULL JOIN (
    SELECT customer_code, min(customer_name) AS staged_name
    FROM stg_customer GROUP BY ALL HAVING count(DISTINCT customer_name) = 1
) USING (customer_code)
