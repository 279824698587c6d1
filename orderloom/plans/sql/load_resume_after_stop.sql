-- The lines of each order that the batch mentions, before and after one undisturbed load.
-- uses: order_totals orders_after_load staged_batch_load
SELECT external_order_no, order_id IS NULL AS is_new, coalesce(line_count, 0) AS lines_before,
       lines_before + coalesce(added_lines, 0) AS lines_after,
       (coalesce(net_amount, 0) + coalesce(added_net, 0))::DECIMAL(38,2) AS net_amount
FROM orders_after_load
LEFT JOIN (SELECT order_id, line_count, net_amount FROM order_totals) USING (order_id)
LEFT JOIN (
    SELECT external_order_no, count(*) AS added_lines, sum(net_amount) AS added_net
    FROM staged_batch_load GROUP BY ALL
) USING (external_order_no)
WHERE external_order_no IN (
    SELECT external_order_no FROM stg_order_header
    UNION SELECT external_order_no FROM stg_order_line
)
