-- The sales facts of a first load of the whole inbox.
-- uses: fitting_edi_headers fitting_edi_lines
WITH headers AS (
    FROM (
        SELECT DISTINCT external_order_no, order_date, buyer_code, supplier_code
        FROM fitting_edi_headers
    ) QUALIFY count(*) OVER (PARTITION BY external_order_no) = 1
), lines AS (
    FROM (
        SELECT DISTINCT external_order_no, line_no, sku, quantity, unit_price, net_amount
        FROM fitting_edi_lines
    ) QUALIFY count(*) OVER (PARTITION BY external_order_no, line_no) = 1
)
SELECT external_order_no, line_no, order_date, buyer_code, supplier_code, sku, quantity, unit_price,
       net_amount
FROM lines JOIN headers USING (external_order_no)
