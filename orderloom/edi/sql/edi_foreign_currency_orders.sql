-- The accepted files whose last currency segment names another currency than the euro.
-- uses: edi_order_headers edi_order_lines file_segments
WITH stated AS (
    SELECT file_name, arg_max(split_part(split_part(segment, ':', 2), '+', 1), place) stated_currency
    FROM file_segments WHERE prefix(segment, 'CUX+2:') GROUP BY file_name
)
SELECT file_name, sender, h.external_order_no, stated_currency, count(line_no) AS line_count,
       coalesce(sum(round(quantity::DECIMAL(38,4) * unit_price, 2)), 0) AS net_amount
FROM edi_order_headers h
JOIN edi_files USING (file_name)
JOIN stated USING (file_name)
LEFT JOIN edi_order_lines USING (file_name)
WHERE stated_currency NOT IN ('', 'EUR')
GROUP BY ALL
