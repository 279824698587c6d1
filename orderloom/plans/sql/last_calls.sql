-- Each code's last sound call, with the last unit that any of them gave and their number.
SELECT * REPLACE (first_value(uom IGNORE NULLS) OVER latest_first AS uom),
       count(*) OVER latest_first AS calls
FROM (SELECT DISTINCT * FROM upsert_calls WHERE entity_code IS NOT NULL AND entity_name IS NOT NULL)
WINDOW latest_first AS (
    PARTITION BY entity, entity_code ORDER BY called_at DESC, call_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER latest_first = 1
