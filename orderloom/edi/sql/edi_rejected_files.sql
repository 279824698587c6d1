-- The first reason for which each file yields no order.
-- uses: segment_values stated_headers
WITH faults AS (
    SELECT file_name, 'bad_' || kind AS reason, raw AS bad_value,
           list_position(['date', 'line_no', 'quantity', 'price'], kind) AS precedence, place
    FROM segment_values
    WHERE CASE kind WHEN 'date' THEN as_date IS NULL
                    WHEN 'line_no' THEN as_line_no IS NULL
                    ELSE as_number IS NULL END
    UNION ALL
    SELECT file_name, 'no_order_number', NULL, 5, 0
    FROM stated_headers WHERE coalesce(external_order_no, '') = ''
)
SELECT file_name, reason, bad_value FROM faults
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY precedence, place) = 1
