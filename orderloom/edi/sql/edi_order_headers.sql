-- One header per accepted file.
-- uses: edi_rejected_files segment_values stated_headers
SELECT file_name, external_order_no, order_date, buyer_code, supplier_code, 'EUR' AS currency
FROM stated_headers
ANTI JOIN edi_rejected_files USING (file_name)
LEFT JOIN (
    SELECT file_name, arg_max(as_date, place) AS order_date
    FROM segment_values WHERE kind = 'date' GROUP BY file_name
) USING (file_name)
