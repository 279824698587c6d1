-- Each order and each line from the first file that has it.
-- uses: fitting_edi_headers fitting_edi_lines
WITH headers AS (
    FROM fitting_edi_headers
    QUALIFY row_number() OVER (PARTITION BY external_order_no ORDER BY received_at, file_name) = 1
), undisputed AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (line_position)
        FROM fitting_edi_lines SEMI JOIN fitting_edi_headers USING (file_name)
    ) QUALIFY count(*) OVER (PARTITION BY file_name, line_no) = 1
)
SELECT external_order_no, line_no, order_date, buyer_code, supplier_code, sku, quantity, unit_price,
       net_amount, l.file_name
FROM undisputed l JOIN headers USING (external_order_no)
QUALIFY row_number() OVER (
    PARTITION BY external_order_no, line_no ORDER BY l.received_at, l.file_name) = 1
