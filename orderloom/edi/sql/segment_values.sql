-- The segments that hold a date or a number, with that value as text and, if readable, typed.
-- uses: file_segments
WITH stated AS (
    SELECT *,
           CASE WHEN prefix(segment, 'DTM+137:') THEN 'date'
                WHEN prefix(segment, 'LIN+') THEN 'line_no'
                WHEN prefix(segment, 'QTY+21:') AND line_position > 0 THEN 'quantity'
                WHEN prefix(segment, 'PRI+AAA:') AND line_position > 0 THEN 'price' END AS kind,
           split_part(segment, if(kind = 'line_no', '+', ':'), 2) AS raw,
           if(length(raw) = 6, if(raw >= '69', '19', '20'), '') || raw AS digits
    FROM file_segments
)
SELECT *,
       if(kind = 'date' AND regexp_full_match(digits, '[0-9]{8}') AND digits >= '0001',
          try_strptime(digits, '%Y%m%d')::DATE, NULL) AS as_date,
       if(regexp_full_match(raw, '[0-9]+'), try_cast(raw AS INT), line_position) AS as_line_no,
       if(regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(raw AS DECIMAL(18,4)), NULL) AS as_number
FROM stated WHERE kind IS NOT NULL
