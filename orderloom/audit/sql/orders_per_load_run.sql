-- Each order is tried against every run.
-- uses: audit_current_state order_totals
WITH writers AS (
    SELECT order_id, run_id, r.status
    FROM core_order JOIN audit_current_state r ON created_at BETWEEN started_at AND finished_at
    WHERE coalesce(message, '') NOT IN ('Customer upserted', 'Product upserted')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT run_id, status, count(*) AS order_count, count(*) FILTER (line_count = 0) AS empty_orders,
       sum(line_count)::BIGINT AS line_count
FROM order_totals LEFT JOIN writers USING (order_id) GROUP BY run_id, status
