-- Every file of the inbox, with how much of it a first load brings into the warehouse.
-- uses: edi_order_headers edi_order_lines fitting_edi_headers edi_to_sales_facts
WITH loaded_orders AS (
    SELECT external_order_no FROM fitting_edi_headers
    GROUP BY ALL HAVING count(DISTINCT (order_date, buyer_code, supplier_code)) = 1
), totals AS (
    SELECT file_name, count(*) AS stated, count(f.net_amount) AS found,
           sum(round(l.quantity::DECIMAL(38,4) * l.unit_price, 2))
               FILTER (WHERE f.net_amount IS NULL) AS missing
    FROM edi_order_lines l
    LEFT JOIN edi_to_sales_facts f USING (external_order_no, line_no, sku, quantity, unit_price)
    GROUP BY ALL
)
SELECT file_name,
       CASE WHEN NOT suffix(file_name, '.edi') THEN 'ignored'
            WHEN external_order_no IS NULL THEN 'rejected'
            WHEN external_order_no NOT IN (FROM loaded_orders) THEN 'order_missing'
            WHEN found < stated THEN 'lines_missing' ELSE 'present' END AS outcome,
       external_order_no, coalesce(stated, 0) AS line_count, coalesce(found, 0) AS lines_found,
       coalesce(missing, 0)::DECIMAL(38,2) AS missing_amount
FROM edi_files LEFT JOIN edi_order_headers USING (file_name) LEFT JOIN totals USING (file_name)
