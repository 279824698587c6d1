-- The lines of the inbox that fit the staging table, with their file's arrival.
-- uses: edi_order_lines
SELECT l.*, received_at, round(quantity::DECIMAL(38,4) * unit_price, 2)::DECIMAL(32,2) AS net_amount
FROM edi_order_lines l JOIN edi_files USING (file_name)
WHERE length(external_order_no) <= 64 AND length(sku) BETWEEN 1 AND 64
