-- The lines of the accepted files.
-- uses: edi_order_headers segment_values
WITH lines AS (
    SELECT file_name, line_position,
           any_value(as_line_no) FILTER (kind = 'line_no') AS line_no,
           any_value(split_part(split_part(segment, '+', 4), ':', 1))
               FILTER (kind = 'line_no') AS sku,
           coalesce(arg_max(as_number, place) FILTER (kind = 'quantity'), 0) AS quantity,
           coalesce(arg_max(as_number, place) FILTER (kind = 'price'), 0) AS unit_price
    FROM segment_values WHERE line_position > 0 GROUP BY ALL
)
SELECT file_name, line_position, external_order_no, line_no, sku, quantity, unit_price
FROM lines JOIN edi_order_headers USING (file_name)
