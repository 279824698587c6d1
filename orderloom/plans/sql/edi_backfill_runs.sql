-- The totals of one load per day of the inbox.
-- uses: edi_rejected_files fitting_edi_headers fitting_edi_lines
WITH daily_headers AS (
    FROM (
        SELECT DISTINCT timezone('UTC', received_at)::DATE AS run_day, external_order_no,
               order_date, buyer_code, supplier_code
        FROM fitting_edi_headers
    ) QUALIFY count(*) OVER (PARTITION BY run_day, external_order_no) = 1
), daily_lines AS (
    FROM (
        SELECT DISTINCT timezone('UTC', received_at)::DATE AS run_day, external_order_no, line_no,
               sku, quantity, unit_price, net_amount
        FROM fitting_edi_lines
    ) QUALIFY count(*) OVER (PARTITION BY run_day, external_order_no, line_no) = 1
), all_orders AS (
    SELECT external_order_no, order_id, '-infinity'::DATE AS order_day FROM core_order
    UNION ALL
    SELECT external_order_no, NULL, min(run_day)
    FROM daily_headers ANTI JOIN core_order USING (external_order_no) GROUP BY external_order_no
), new_lines AS (
    FROM daily_lines
    JOIN all_orders USING (external_order_no)
    ANTI JOIN core_order_line USING (order_id, line_no)
    WHERE order_day <= run_day
    QUALIFY run_day = min(run_day) OVER (PARTITION BY external_order_no, line_no)
), days AS (
    SELECT timezone('UTC', received_at)::DATE AS run_day, count(*) AS file_count,
           count(reason) AS rejected_files
    FROM edi_files LEFT JOIN edi_rejected_files USING (file_name)
    WHERE suffix(file_name, '.edi') GROUP BY ALL
)
SELECT run_day, file_count, rejected_files,
       (SELECT count(*) FROM all_orders o WHERE o.order_day = days.run_day) AS orders_inserted,
       count(line_no) AS lines_inserted, count(*) FILTER (order_day < run_day) AS late_lines,
       coalesce(sum(net_amount), 0) AS net_amount
FROM days LEFT JOIN new_lines USING (run_day)
GROUP BY run_day, file_count, rejected_files
