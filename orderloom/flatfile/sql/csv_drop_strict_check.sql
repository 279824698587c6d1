-- The first step of a strict load at which each drop repeats a key.
-- uses: sound_csv_records
WITH records AS (
    SELECT folder, file_name, texts['LineNo']::INT AS line_no,
           coalesce(texts['ExternalOrderNo'], texts['CustomerCode'], texts['SKU']) AS key_text
    FROM sound_csv_records
), offered AS (
    SELECT *, count(*) OVER (PARTITION BY folder, file_name, key_text, line_no) > 1 AS repeated
    FROM records r
    WHERE CASE file_name
        WHEN 'OrderHeader.csv' THEN key_text NOT IN (SELECT external_order_no FROM core_order)
        WHEN 'OrderLine.csv' THEN (
            key_text IN (SELECT external_order_no FROM core_order) OR EXISTS (
                FROM records h WHERE h.file_name = 'OrderHeader.csv'
                    AND h.folder = r.folder AND h.key_text = r.key_text)
        ) AND NOT EXISTS (
            FROM core_order JOIN core_order_line l USING (order_id)
            WHERE external_order_no = r.key_text AND l.line_no = r.line_no)
        ELSE true END
), drops AS (
    SELECT folder,
           CASE WHEN bool_or(repeated AND file_name = 'Customer.csv') THEN 'customers'
                WHEN bool_or(repeated AND file_name = 'Product.csv') THEN 'products'
                WHEN bool_or(repeated AND file_name = 'OrderHeader.csv') THEN 'orders'
                WHEN bool_or(repeated) THEN 'lines' END AS failed_step,
           count(*) FILTER (file_name = 'OrderHeader.csv') AS new_headers,
           count(*) FILTER (file_name = 'OrderLine.csv') AS new_lines
    FROM (SELECT DISTINCT folder FROM csv_files) LEFT JOIN offered USING (folder)
    GROUP BY folder
)
SELECT folder, if(failed_step IS NULL, 'SUCCESS', 'FAILED') AS status, failed_step, new_headers,
       new_lines
FROM drops
