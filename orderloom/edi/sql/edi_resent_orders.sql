-- Each later file of an order, compared in full with the first.
-- uses: edi_order_headers edi_order_lines
WITH contents AS (
    SELECT file_name, list_sort(list((line_no, sku, quantity, unit_price))) AS lines
    FROM edi_order_lines GROUP BY file_name
), files AS (
    SELECT *, row_number() OVER arrivals AS arrival
    FROM edi_order_headers JOIN edi_files USING (file_name) LEFT JOIN contents USING (file_name)
    WINDOW arrivals AS (PARTITION BY external_order_no ORDER BY received_at, file_name)
)
SELECT b.file_name, external_order_no, a.file_name AS first_file,
       (epoch_us(b.received_at) - epoch_us(a.received_at)) // 1000000 AS delay_seconds,
       CASE WHEN a.file_bytes = b.file_bytes THEN 'same_bytes'
            WHEN (a.order_date, a.buyer_code, a.supplier_code, a.lines) IS NOT DISTINCT FROM
                 (b.order_date, b.buyer_code, b.supplier_code, b.lines) THEN 'same_order'
            ELSE 'amended' END AS resend_kind
FROM files a JOIN files b USING (external_order_no)
WHERE a.arrival = 1 AND b.arrival > 1
