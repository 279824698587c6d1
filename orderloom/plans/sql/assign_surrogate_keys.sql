-- Old ids for known order numbers, and the next ones in sorted order for the others.
SELECT external_order_no,
       coalesce(order_id, (SELECT coalesce(max(order_id), 0) FROM core_order)
           + row_number() OVER (PARTITION BY order_id IS NULL ORDER BY external_order_no)) order_id,
       o.order_id IS NULL AS is_new
FROM (SELECT DISTINCT external_order_no FROM stg_order_header)
LEFT JOIN core_order o USING (external_order_no)
