-- The states of each customer that differ from the one before.
WITH states AS (
    SELECT customer_code, customer_name, city, country, NULL AS valid_from, NULL AS call_id
    FROM core_customer
    UNION
    SELECT entity_code, entity_name, city, country, called_at, call_id FROM upsert_calls
    WHERE entity = 'customer' AND entity_code IS NOT NULL AND entity_name IS NOT NULL
), changes AS (
    FROM states
    QUALIFY (customer_name, city, country) IS DISTINCT FROM lag((customer_name, city, country))
        OVER (PARTITION BY customer_code ORDER BY valid_from NULLS FIRST, call_id)
)
SELECT customer_code, (row_number() OVER in_order)::INT AS version_no, customer_name, city, country,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY customer_code ORDER BY valid_from NULLS FIRST, call_id)
