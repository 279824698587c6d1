-- The headers of the inbox that fit the staging table, with their file's arrival.
-- uses: edi_order_headers
SELECT h.* REPLACE (nullif(supplier_code, '') AS supplier_code), received_at
FROM edi_order_headers h JOIN edi_files USING (file_name)
WHERE order_date IS NOT NULL AND length(external_order_no) <= 64
  AND length(buyer_code) BETWEEN 1 AND 50 AND coalesce(length(supplier_code), 0) <= 50
