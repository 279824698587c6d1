-- The customers after all upsert calls. New ones have a null id here.
-- uses: last_calls
SELECT customer_code, customer_id, customer_name, city, country, 'kept' AS change_kind,
       0::BIGINT AS calls_applied
FROM core_customer ANTI JOIN last_calls ON entity = 'customer' AND entity_code = customer_code
UNION ALL
SELECT entity_code, customer_id, entity_name, c.city, c.country,
       if(customer_id IS NULL, 'inserted', 'updated'), calls
FROM last_calls c LEFT JOIN core_customer ON entity_code = customer_code WHERE entity = 'customer'
