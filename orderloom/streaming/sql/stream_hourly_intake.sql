-- The inbox per hour.
-- uses: edi_order_lines edi_rejected_files
WITH per_file AS (
    SELECT file_name, count(*) AS lines, sum(round(quantity::DECIMAL(38,4) * unit_price, 2)) AS net
    FROM edi_order_lines GROUP BY file_name
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS file_count,
       sum(octet_length(file_bytes))::BIGINT AS byte_count,
       count(*) FILTER (NOT suffix(file_name, '.edi')) AS skipped_files,
       count(reason) AS rejected_files, file_count - skipped_files - rejected_files AS order_files,
       coalesce(sum(lines), 0)::BIGINT AS line_count, coalesce(sum(net), 0) AS net_amount
FROM edi_files LEFT JOIN edi_rejected_files USING (file_name) LEFT JOIN per_file USING (file_name)
GROUP BY hour_start
